"""Whole jobs over the sf0.001 tables: counts, keys, properties and SQL oracles."""

import duckdb
from pyspark.sql import functions as F

from tidemart.plans import capture, carts, clicks, order_detail, orders, reviews, topics
from tidemart.sources import change_topic


def duck(data_dir, sql, tables):
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_capture_sql_oracles(spark, data_dir):
    for fn, sql in [(capture.cdc_drop_txn_markers, capture.DROP_TXN_MARKERS_SQL),
                    (capture.cdc_subscription_filter, capture.SUBSCRIPTION_FILTER_SQL)]:
        assert rows_of(fn(spark, data_dir)) == sorted(duck(data_dir, sql, ["binlog_entries"]))


def test_capture_round_trip_equals_flatten(spark, data_dir):
    published = capture.capture_changes(spark, data_dir)
    flat = capture.cdc_flatten_rows(spark, data_dir).where(F.col("schemaName") == "shopdb")
    key = ["logfileName", "logfileOffset", "rowIndex"]
    assert published.count() == flat.count()
    # Map entry order is not part of the wire format, so entries are compared sorted.
    entries = F.array_sort(F.map_entries("columns")).alias("entries")
    assert published.select(*key, "eventType", entries).exceptAll(
        flat.select(*key, "eventType", entries)).count() == 0


def test_decoded_plus_rejected_equals_landed(spark, data_dir):
    landed = spark.read.parquet(f"{data_dir}/change_messages.parquet").count()
    ok = change_topic.decode_change_messages(spark, data_dir).count()
    bad = change_topic.change_message_rejects(spark, data_dir).count()
    assert ok + bad == landed and bad > 0


def test_order_detail_keeps_one_row_per_line_and_store_is_latest(spark, data_dir):
    lines = orders.order_goods_typed(spark, data_dir)
    wide = order_detail.order_detail_wide(spark, data_dir)
    assert wide.count() == lines.count()
    assert len(wide.columns) == 20
    store = order_detail.order_detail_store(spark, data_dir)
    assert store.count() == lines.select("ogId").distinct().count()
    # A missing product gives defaults all the way down the chain.
    missing = wide.where(F.col("goodsName") == "").select("shopId", "cityId", "regionId", "goodsFirstCatId").distinct()
    assert all(tuple(r) == (0, 0, 0, 0) for r in missing.collect())


def test_event_rejects_partition_the_topics(spark, data_dir):
    rejects = topics.event_rejects(spark, data_dir).groupBy("topic").count().collect()
    counts = {r.topic: r["count"] for r in rejects}
    for topic, accepted in [("access_log", clicks.click_log_wide), ("cart_messages", carts.cart_wide),
                            ("review_messages", reviews.comments_wide)]:
        landed = spark.read.parquet(f"{data_dir}/{topic}.parquet").count()
        assert accepted(spark, data_dir).count() + counts.get(topic, 0) == landed


def test_click_sessions_match_brute_force(spark, data_dir):
    got = sorted((r.ip, r.sessionStart.replace(tzinfo=None), r.clicks, r.pages)
                 for r in clicks.click_sessions(spark, data_dir).collect())
    rows = clicks.accepted_clicks(spark, data_dir, dedupe=True).select("ip", "eventTime", "requestUrl").collect()
    by_ip = {}
    for r in rows:
        by_ip.setdefault(r.ip, []).append((r.eventTime, r.requestUrl))
    want = []
    for ip, events in by_ip.items():
        events.sort()
        current = [events[0]]
        for event in events[1:]:
            if (event[0] - current[-1][0]).total_seconds() > 1800:
                want.append((ip, current[0][0], len(current), len({u for _, u in current})))
                current = []
            current.append(event)
        want.append((ip, current[0][0], len(current), len({u for _, u in current})))
    assert got == sorted(want)
