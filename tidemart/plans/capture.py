"""Capture job: fetched database log entries to change envelopes on the change topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators import cdc
from ..operators.envelope_codec import decode_messages, encode_envelopes as encode
from ..session import scratch_dir
from ..sources.connectors import Connector, as_messages
from ..sources.tables import read_table

CHANGE_TOPIC = "change_messages"

# Reference SQL (DuckDB) of the marker filter over the binlog_entries table.
DROP_TXN_MARKERS_SQL = """
SELECT entryType, logfileName, logfileOffset, executeTime, schemaName, tableName, eventType,
       CAST(len(rows) AS INTEGER) AS rowCount
FROM binlog_entries
WHERE entryType NOT IN ('TRANSACTIONBEGIN', 'TRANSACTIONEND')
"""

# Reference SQL (DuckDB) of the default subscription, one pattern matched over the whole name.
SUBSCRIPTION_FILTER_SQL = r"""
SELECT entryType, logfileName, logfileOffset, executeTime, schemaName, tableName, eventType,
       CAST(len(rows) AS INTEGER) AS rowCount
FROM binlog_entries
WHERE regexp_full_match(coalesce(schemaName, '') || '.' || coalesce(tableName, ''), 'shopdb\..*')
"""


def log_entries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "binlog_entries")


def cdc_subscription_filter(spark: SparkSession, base: str,
                            patterns: Sequence[str] = cdc.DEFAULT_SUBSCRIPTION) -> DataFrame:
    return cdc.with_row_count(cdc.subscription_filter(log_entries(spark, base), patterns))


def cdc_drop_txn_markers(spark: SparkSession, base: str) -> DataFrame:
    return cdc.with_row_count(cdc.drop_txn_markers(log_entries(spark, base)))


def cdc_flatten_rows(spark: SparkSession, base: str) -> DataFrame:
    return cdc.flatten_rows(log_entries(spark, base), with_sizes=True)


def encode_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Flattened envelopes encoded as change-topic message bytes."""
    return encode(cdc.flatten_rows(log_entries(spark, base)))


def capture_changes(spark: SparkSession, base: str, patterns: Sequence[str] = cdc.DEFAULT_SUBSCRIPTION,
                    sink: Connector | None = None) -> DataFrame:
    """Publish the changes of subscribed tables to the change topic; returns what the topic now carries, decoded.

    The messages go through the connector ``sink``, without a key; by default to a new Parquet folder.
    """
    sink = sink or Connector("parquet", {"path": scratch_dir(spark, "change-topic") + "/{topic}"})
    sink.write(encode(cdc.capture(log_entries(spark, base), patterns)), CHANGE_TOPIC, 0)
    landed = as_messages(sink.read(spark, CHANGE_TOPIC), "value")
    return decode_messages(landed).select("logfileName", "logfileOffset", "executeTime", "schemaName",
                                          "tableName", "eventType", "columns", "rowIndex")
