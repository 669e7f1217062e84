"""The landed change topic, decoded once and shared by every database job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.envelope_codec import decode_messages
from ..session import scratch_dir
from .tables import path_stamp, read_table, table_path

ENVELOPE_COLUMNS = ["msgPartition", "msgOffset", "logfileName", "logfileOffset", "executeTime",
                    "schemaName", "tableName", "eventType", "columns", "rowIndex"]

_MATERIALISED: dict = {}


def decoded_change_topic(spark: SparkSession, base: str) -> DataFrame:
    """Every landed change message, decoded (accepted rows have a null ``reason``).

    Decoding runs Python once per message, so the result is written to the
    shared checkpoint folder once per input, partitioned by source table, and
    then read by all jobs of the session. A job reads its own tables only.
    """
    path = table_path(base, "change_messages")
    key = (id(spark), path, path_stamp(spark, path))
    cached = _MATERIALISED.get(key)
    if cached is not None:
        return cached
    out = f"{scratch_dir(spark, 'change-topic')}/decoded"
    messages = decode_messages(read_table(spark, base, "change_messages"))
    # The letter before the name keeps an empty table name apart from none, and every name a text.
    (messages.withColumn("source", F.concat(F.lit("t"), "tableName")).drop("tableName")
     .write.partitionBy("source").parquet(out))
    decoded = (spark.read.schema(messages.drop("tableName").schema.add("source", "string")).parquet(out)
               .withColumn("tableName", F.expr("substring(source, 2)")).select(*messages.columns))
    _MATERIALISED[key] = decoded
    return decoded


_ACCEPTED: dict = {}


def decode_change_messages(spark: SparkSession, base: str) -> DataFrame:
    """Decoded envelope rows of the change topic, redelivered copies included."""
    decoded = decoded_change_topic(spark, base)
    cached = _ACCEPTED.get(id(decoded))
    if cached is None or cached[0] is not decoded:
        cached = (decoded, decoded.where(F.col("reason").isNull()).select(*ENVELOPE_COLUMNS))
        _ACCEPTED[id(decoded)] = cached
    return cached[1]


def change_message_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Landed change messages that do not decode, with the reason."""
    return (decoded_change_topic(spark, base).where(F.col("reason").isNotNull())
            .select("msgPartition", "msgOffset", "msgTime", "value", "reason"))
