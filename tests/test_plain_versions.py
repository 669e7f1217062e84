"""Routing, flattening and current lookups equal plain Python over the landed tables."""

from collections import Counter

from tidemart.plans import capture
from tidemart.sources.change_topic import decode_change_messages


def freeze(value):
    return tuple(sorted(value.items())) if isinstance(value, dict) else value


def counted(rows):
    return Counter(tuple(map(freeze, row)) for row in rows)


def test_flattened_rows(spark, data_dir):
    want = []
    for e in spark.read.parquet(f"{data_dir}/binlog_entries.parquet").where("entryType = 'ROWDATA'").collect():
        event = e.eventType.lower()
        for i, row in enumerate(e.rows or []):
            before, after = row.before or {}, row.after or {}
            image = {"insert": after, "update": after, "delete": before}.get(event, {})
            want.append((e.logfileName, e.logfileOffset, e.executeTime, e.schemaName, e.tableName, event, i, image, len(before), len(after)))
    got = capture.cdc_flatten_rows(spark, data_dir).select(
        "logfileName", "logfileOffset", "executeTime", "schemaName", "tableName", "eventType", "rowIndex", "columns", "beforeSize", "afterSize")
    assert want and counted(got.collect()) == counted(want)
