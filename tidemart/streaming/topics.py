"""Reading landed topics as streams, and console taps for live inspection."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from ..session import scratch_dir
from ..sources.connectors import Connector, as_messages, landed_topics
from ..sources.tables import TOPIC_PAYLOAD
from . import storage


def topic_stream(spark: SparkSession, base: str, topic: str) -> DataFrame:
    """A landed topic as a stream of messages."""
    return as_messages(landed_topics(base).stream(spark, topic), TOPIC_PAYLOAD[topic])


def read_text_topic(spark: SparkSession, base: str, topic: str = "access_log", start: str = "latest",
                    checkpoint: str | None = None, sink: str | None = None, source: Connector | None = None) -> DataFrame:
    """Consume a text topic once from its stored offsets; return the messages of this run.

    Offsets live in ``checkpoint``; a second run with the same checkpoint
    returns no message twice. With no stored offsets, ``start="latest"``
    records the topic's current end and returns nothing, and
    ``start="earliest"`` reads from the beginning. The topic is landed below
    ``base``, or stands behind any connector given as ``source``. Paths may lie
    on any file system that Spark reads.
    """
    checkpoint = checkpoint or scratch_dir(spark, f"read-{topic}")
    sink = sink or scratch_dir(spark, f"read-{topic}-out")
    payload = TOPIC_PAYLOAD[topic]
    fresh = not storage.exists(spark, f"{checkpoint.rstrip('/')}/offsets")
    stream = as_messages((source or landed_topics(base)).stream(spark, topic, start), payload).select(
        "msgPartition", "msgOffset", "msgTime", F.col(payload).alias("value"))
    out = f"{sink.rstrip('/')}/run={uuid.uuid4().hex}"
    skip = fresh and start == "latest"

    def write(batch: DataFrame, batch_id: int) -> None:
        if not skip:  # skipping a batch records its offsets without reading it
            storage.write_batch(batch, out, batch_id)

    (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    schema = "msgPartition int, msgOffset bigint, msgTime timestamp, value string"
    if not storage.exists(spark, out):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out).drop("batch_id")


def replay_text_topic(spark: SparkSession, base: str) -> DataFrame:
    """All messages of the landed access log, read as a stream from the beginning."""
    return read_text_topic(spark, base, start="earliest")


def stream_tap(stream: DataFrame, label: str, rows: int = 20):
    """Print each micro-batch of a live stream under ``label`` (console sink); returns the query."""
    return (stream.writeStream.format("console").queryName(label)
            .option("numRows", rows).option("truncate", False).start())


def tap_topic(spark: SparkSession, base: str, topic: str = "cart_messages", label: str | None = None,
              rows: int = 5, checkpoint: str | None = None, source: Connector | None = None) -> DataFrame:
    """Tap a landed topic once: print each micro-batch's first rows under a label.

    Returns one row per tapped batch (label, batch id, rows in the batch), so
    a run can be checked without reading the console. The rows are counted on
    the way to the first ones by position, so a batch is read once.
    """
    label, payload = label or topic, TOPIC_PAYLOAD[topic]
    counts: list[tuple[str, int, int]] = []

    def show(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        counted = batch.observe(seen, F.count(F.lit(1)).alias("rows"))
        first = counted.orderBy("msgPartition", "msgOffset").limit(rows).collect()
        print(f"== {label} batch {batch_id}", *[f"{r.msgPartition}/{r.msgOffset} {str(r[payload])[:80]}" for r in first], sep="\n")
        counts.append((label, batch_id, seen.get["rows"]))

    stream = as_messages((source or landed_topics(base)).stream(spark, topic), payload)
    (stream.writeStream.foreachBatch(show).option("checkpointLocation", checkpoint or scratch_dir(spark, f"tap-{topic}-ckpt"))
     .trigger(availableNow=True).start().awaitTermination())
    return spark.createDataFrame(counts, "label string, batchId int, rows bigint")
