"""Streaming count of cart adds and quantity per product and event-time minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.events import parse_cart_events
from ..session import scratch_dir
from . import storage
from .topics import topic_stream


def cart_minute_counts(stream: DataFrame) -> DataFrame:
    """Streaming aggregation of accepted cart events per (goodsId, UTC minute of addTime).

    Redelivered copies repeat msgPartition and msgOffset. No watermark is set,
    neither to remove them nor to aggregate: a partition may lag behind the
    others by any time, and its events still count in their own minute. The
    price is one small state entry per message.
    """
    events = parse_cart_events(stream).where(F.col("reason").isNull())
    unique = events.dropDuplicates(["msgPartition", "msgOffset"])
    return (unique.groupBy("goodsId", F.window(F.timestamp_millis("addTime"), "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("adds"), F.sum(F.coalesce("count", F.lit(0))).cast("bigint").alias("quantity"))
            .select("goodsId", F.col("w.start").alias("minuteStart"), "adds", "quantity"))


def cart_adds_per_minute_stream(spark: SparkSession, base: str, out: str | None = None,
                                checkpoint: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Run the streaming aggregation over the landed cart topic and return its final result.

    Each micro-batch writes the groups it updated; the result is the latest
    update per (goodsId, minuteStart).
    """
    out = out or scratch_dir(spark, "cart-minutes-out")
    checkpoint = checkpoint or scratch_dir(spark, "cart-minutes-ckpt")

    def write(batch: DataFrame, batch_id: int) -> None:
        storage.write_batch(batch.withColumn("_batch", F.lit(batch_id)), out, batch_id)

    query = (cart_minute_counts(topic_stream(spark, base, "cart_messages")).writeStream
             .outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()
    updates = spark.read.parquet(out).drop("batch_id")
    return storage.latest_by_key(updates, ["goodsId", "minuteStart"], "_batch").drop("_batch")
