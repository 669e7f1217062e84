"""Order, basket and visit metrics over small change logs made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemart.operators import iprange
from tidemart.operators.cdc import with_position
from tidemart.plans.clicks import conversion_by_source
from tidemart.session import checkpoint_root

MINUTE = 60_000


def change(table, offset, minute, event="update", **columns):
    return (0, offset, "log.000001", offset, minute * MINUTE, "shopdb", table, event,
            {k: str(v) for k, v in columns.items()}, 0)


def log(spark, *changes):
    twice = [*changes, *changes[::-1]]  # every message is delivered twice, the second time in reverse
    return with_position(spark.createDataFrame(twice, (
        "msgPartition int, msgOffset bigint, logfileName string, logfileOffset bigint, executeTime bigint, "
        "schemaName string, tableName string, eventType string, columns map<string,string>, rowIndex int")))


def line(offset, og, order, goods, num=1, price=2.5, event="insert"):
    return change("order_goods", offset, offset, event, ogId=og, orderId=order, goodsId=goods, goodsNum=num, goodsPrice=price)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_conversion_by_source(spark):
    visits = [("a", 0, "News.example", "/"), ("a", 5, None, "/order/confirm?id=1"), ("a", 60, None, "/order/confirm/x"),
              ("b", 0, "news.example", "/order"), ("c", 3, None, "/order/confirm#top")]
    clicks = spark.createDataFrame(
        [(0, i, ip, dt.datetime(2026, 3, 1) + dt.timedelta(minutes=m), host, url) for i, (ip, m, host, url) in enumerate(visits)],
        "msgPartition int, msgOffset bigint, ip string, eventTime timestamp_ntz, refererDomain string, requestUrl string")
    assert rows(conversion_by_source(clicks)) == [("news.example", 2, 1, 0.5), (None, 2, 1, 0.5)]


@pytest.mark.parametrize("length", [4, 400])
def test_long_chains_of_overlapping_ranges(spark, length):
    checkpoint_root(spark)
    # Each range reaches into the next one, so every second one is kept.
    raw = spark.range(length).select(*[F.concat(F.lit("10.0."), F.floor(n / 256), F.lit("."), n % 256).alias(name)
                                       for name, n in [("beginIp", F.col("id") * 2), ("endIp", F.col("id") * 2 + 2)]],
                                     F.lit("x").alias("country"), F.lit("y").alias("area"))
    assert iprange.prepare_ranges(raw).count() == length / 2
