"""Streaming jobs equal their batch formulation over the same landed rows."""

from pyspark.sql import functions as F

from tidemart.plans import carts
from tidemart.streaming.cart_minutes import cart_adds_per_minute_stream
from tidemart.streaming.topics import read_text_topic


def test_cart_minutes_stream_equals_batch(spark, data_dir, tmp_path):
    streamed = cart_adds_per_minute_stream(spark, data_dir, out=str(tmp_path / "out"), checkpoint=str(tmp_path / "ck"))
    events = carts.cart_events(spark, data_dir, dedupe=True).where(F.col("reason").isNull())
    batch = (events.groupBy("goodsId", F.window(F.timestamp_millis("addTime"), "1 minute").start.alias("minuteStart"))
             .agg(F.count(F.lit(1)).alias("adds"), F.sum(F.coalesce("count", F.lit(0))).cast("bigint").alias("quantity")))
    cols = ["goodsId", "minuteStart", "adds", "quantity"]
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(streamed.select(*cols)).count() == 0


def test_text_topic_is_not_read_twice(spark, data_dir, tmp_path):
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    first = read_text_topic(spark, data_dir, "review_messages", "earliest", ck, out)
    landed = spark.read.parquet(f"{data_dir}/review_messages.parquet").count()
    assert first.count() == landed
    again = read_text_topic(spark, data_dir, "review_messages", "earliest", ck, out)
    assert again.count() == 0
    latest = read_text_topic(spark, data_dir, "cart_messages", "latest", str(tmp_path / "ck2"), str(tmp_path / "o2"))
    assert latest.count() == 0
