"""Topics read from and published to connectors that the caller names."""

from pyspark.sql import functions as F

from tidemart.operators import dimensions
from tidemart.plans import capture, clicks, reviews
from tidemart.streaming.topics import tap_topic
from tidemart.streaming.warehouse import publish_wide_topics


def test_tap_counts_every_message_once(spark, data_dir, capsys):
    seen = tap_topic(spark, data_dir, "review_messages", "reviews", rows=2).collect()
    assert sum(r.rows for r in seen) == spark.read.parquet(f"{data_dir}/review_messages.parquet").count()
    assert capsys.readouterr().out.count("\n") == 3 * len(seen)


def test_a_lookup_reads_only_the_keys_of_its_batch(spark):
    history = spark.createDataFrame([("goods", str(i), i) for i in range(9)], "dimension string, dimKey string, pos int")
    limited = dimensions.of_keys(history, spark.createDataFrame([(3,), (3,), (None,), (99,)], "goodsId bigint"), "goodsId")
    assert [r.dimKey for r in limited.collect()] == ["3"]
    assert "LeftSemi" in limited._jdf.queryExecution().executedPlan().toString()
