"""Landed topics behind paths with a scheme, and messages that lag behind others."""

import datetime as dt

from tidemart.functions.times import normalize_epoch_time, normalize_log_time
from tidemart.operators.hierarchy import closure
from tidemart.session import checkpoint_root
from tidemart.sources.tables import read_table
from tidemart.streaming.cart_minutes import cart_adds_per_minute_stream
from tidemart.streaming.topics import read_text_topic

NOW = dt.datetime(2026, 3, 9)


def land(spark, base, topic, column, payload, offsets, when=NOW):
    (spark.createDataFrame([(0, i, when, payload) for i in offsets],
                           f"msgPartition int, msgOffset bigint, msgTime timestamp, {column} string")
     .coalesce(1).write.mode("append").parquet(f"{base}/{topic}.parquet"))


def test_new_files_are_read(spark, tmp_path):
    base = f"file://{tmp_path}"
    land(spark, base, "access_log", "line", "x", range(3))
    assert read_table(spark, base, "access_log").count() == 3
    land(spark, base, "access_log", "line", "x", range(3, 6))
    assert read_table(spark, base, "access_log").count() == 6


def test_reading_starts_at_the_latest_message_and_repeats_none(spark, tmp_path):
    base, state = f"file://{tmp_path}/in", {"checkpoint": f"file://{tmp_path}/state", "sink": f"file://{tmp_path}/out"}
    land(spark, base, "access_log", "line", "x", range(4))
    assert read_text_topic(spark, base, **state).count() == 0
    land(spark, base, "access_log", "line", "x", range(4, 6))
    assert sorted(r.msgOffset for r in read_text_topic(spark, base, **state).collect()) == [4, 5]
    assert read_text_topic(spark, base, **state).count() == 0


def test_lagging_cart_messages_count(spark, tmp_path):
    base, event = str(tmp_path / "in"), '{"goodsId":"g","count":1,"addTime":1771200000123}'
    state = {"out": str(tmp_path / "out"), "checkpoint": str(tmp_path / "state")}
    adds = lambda: [r.adds for r in cart_adds_per_minute_stream(spark, base, **state).collect()]
    land(spark, base, "cart_messages", "json", event, range(5))
    assert adds() == [5]
    land(spark, base, "cart_messages", "json", event, range(5, 12), NOW - dt.timedelta(days=2))
    assert adds() == [12]
    land(spark, base, "cart_messages", "json", event, range(8, 10))
    assert adds() == [12]


def test_times_out_of_range(spark):
    row = spark.createDataFrame([("17/Feb/2026:08:05:60 +0800", 99999999999999999)], "t string, m bigint")
    assert row.select(normalize_log_time(row.t), normalize_epoch_time(row.m)).first() == (None, None)


def test_closure_of_a_circle(spark):
    checkpoint_root(spark)
    nodes = spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a"), ("d", "d")], "id string, parent string")
    assert sorted(tuple(r) for r in closure(nodes).collect()) == [("a", "b", 1), ("b", "a", 1), ("c", "a", 1), ("c", "b", 2)]
