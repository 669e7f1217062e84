"""Steps that see every event run as compiled code: the JVM never compiles a method of more than 8000 bytes."""

import re

import pytest

from pyspark.sql import functions as F

from tidemart.operators import dimensions
from tidemart.operators.events import parse_access_log
from tidemart.plans.carts import CART_DIMS, widen_carts
from tidemart.plans.clicks import widen_clicks
from tidemart.schemas import DIMENSIONS
from tidemart.streaming.warehouse import rejected_payload

RANGES = "beginIp bigint, endIp bigint, country string, area string"


@pytest.fixture
def planned_at_once(spark):
    """Shows the code of all stages before any has run."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def largest_method(rows, capsys) -> int:
    rows.explain("codegen")
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))


def test_widened_clicks(spark, planned_at_once, capsys):
    lines = spark.createDataFrame([], "msgPartition int, msgOffset bigint, msgTime timestamp, line string").repartition(2)
    assert largest_method(widen_clicks(parse_access_log(lines), spark.createDataFrame([], RANGES)), capsys) < 8000


def test_widened_carts(spark, planned_at_once, capsys):
    versions = {}
    for dim in CART_DIMS:
        attrs = ", ".join(f"{name}: {kind}" for name, kind in DIMENSIONS[dim]["typed"])
        versions[dim] = dimensions.time_versions(spark.createDataFrame(
            [], f"dimKey string, pos struct<file: bigint, offset: bigint, row: int>, deleted boolean, attrs struct<{attrs}>, executeTime bigint"))
    events = spark.createDataFrame([], "msgPartition int, msgOffset bigint, goodsId string, userId string, count int, guid string, "
                                       "addTime bigint, ip string").repartition(2)
    assert largest_method(widen_carts(events, versions, spark.createDataFrame([], RANGES)), capsys) < 8000


def test_only_rejected_messages_keep_their_text(spark):
    parsed = spark.createDataFrame([(1, "good", None), (2, "bad", "malformed JSON")], "n int, json string, reason string")
    assert [r.json for r in rejected_payload(parsed, "json").orderBy(F.col("n")).collect()] == [None, "bad"]
