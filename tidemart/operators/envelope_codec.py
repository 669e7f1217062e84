"""Change-topic message format: encode and decode row envelopes inside Arrow batches.

The change topic carries one protobuf message per changed row. Spark's own
protobuf functions need a connector jar, so the standard ``google.protobuf``
runtime does the per-message work inside ``mapInArrow``: Spark partitions
the topic, Arrow moves whole batches, and Python only walks bytes.

Field numbers of the envelope message (proto3):
executeTime 1 (uint64), schemaName 2, tableName 3, eventType 4 (strings),
columns 5 (map<string,string>), rowIndex 6 (uint32),
logfileOffset 14 (uint64), logfileName 15 (string).
"""

from __future__ import annotations

from collections.abc import Iterator

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's batch functions by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CACHE_MODULE = "_tidemart_envelope_class"

ENVELOPE_FIELDS = [
    ("executeTime", 1, "uint64"), ("schemaName", 2, "string"), ("tableName", 3, "string"),
    ("eventType", 4, "string"), ("rowIndex", 6, "uint32"), ("logfileOffset", 14, "uint64"),
    ("logfileName", 15, "string"),
]
COLUMNS_FIELD = 5
DECODED_AT_ONCE = 500
INT64_MAX = 2 ** 63 - 1
INT32_MAX = 2**31 - 1


def envelope_class():
    """Build (once per Python process) the envelope message class from an in-code descriptor.

    The class is cached in a registry module, not in a global of this module,
    so the batch functions shipped by value never carry it along.
    """
    import types

    holder = sys.modules.get(_CACHE_MODULE)
    if holder is None:
        from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

        fdp = descriptor_pb2.FileDescriptorProto(name="tidemart_envelope.proto", package="tidemart",
                                                 syntax="proto3")
        msg = fdp.message_type.add(name="RowEnvelope")
        fd = descriptor_pb2.FieldDescriptorProto
        kinds = {"uint64": fd.TYPE_UINT64, "uint32": fd.TYPE_UINT32, "string": fd.TYPE_STRING}
        for name, number, kind in ENVELOPE_FIELDS:
            msg.field.add(name=name, number=number, type=kinds[kind], label=fd.LABEL_OPTIONAL)
        entry = msg.nested_type.add(name="ColumnsEntry")
        entry.options.map_entry = True
        entry.field.add(name="key", number=1, type=fd.TYPE_STRING, label=fd.LABEL_OPTIONAL)
        entry.field.add(name="value", number=2, type=fd.TYPE_STRING, label=fd.LABEL_OPTIONAL)
        msg.field.add(name="columns", number=COLUMNS_FIELD, type=fd.TYPE_MESSAGE,
                      label=fd.LABEL_REPEATED, type_name=".tidemart.RowEnvelope.ColumnsEntry")
        pool = descriptor_pool.DescriptorPool()
        pool.Add(fdp)
        holder = types.ModuleType(_CACHE_MODULE)
        holder.cls = message_factory.GetMessageClass(pool.FindMessageTypeByName("tidemart.RowEnvelope"))
        sys.modules[_CACHE_MODULE] = holder
    return holder.cls


DECODED_SCHEMA = (
    "msgPartition int, msgOffset bigint, msgTime timestamp, logfileName string, "
    "logfileOffset bigint, executeTime bigint, schemaName string, tableName string, "
    "eventType string, columns map<string,string>, rowIndex int, value binary, reason string"
)

_DECODED_ARROW = pa.schema([
    ("msgPartition", pa.int32()), ("msgOffset", pa.int64()), ("msgTime", pa.timestamp("us", tz="UTC")),
    ("logfileName", pa.string()), ("logfileOffset", pa.int64()), ("executeTime", pa.int64()),
    ("schemaName", pa.string()), ("tableName", pa.string()), ("eventType", pa.string()),
    ("columns", pa.map_(pa.string(), pa.string())), ("rowIndex", pa.int32()), ("value", pa.binary()),
    ("reason", pa.string()),
])


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cls = envelope_class()
    # A few messages at a time: as Python objects their columns take many times the room.
    for batch in (whole.slice(start, DECODED_AT_ONCE) for whole in batches for start in range(0, whole.num_rows, DECODED_AT_ONCE)):
        values = batch.column("value").to_pylist()
        out = {name: [] for name in _DECODED_ARROW.names}
        for raw in values:
            msg = cls()
            reason = None
            try:
                if raw is None:
                    reason = "empty message"
                else:
                    msg.ParseFromString(raw)
                    if max(msg.logfileOffset, msg.executeTime) > INT64_MAX or msg.rowIndex > INT32_MAX:
                        reason = "number out of range"
            except Exception as err:  # malformed wire data or invalid UTF-8 text
                reason = f"undecodable: {type(err).__name__}"
            if reason is None:
                out["logfileName"].append(msg.logfileName)
                out["logfileOffset"].append(msg.logfileOffset)
                out["executeTime"].append(msg.executeTime)
                out["schemaName"].append(msg.schemaName)
                out["tableName"].append(msg.tableName)
                out["eventType"].append(msg.eventType)
                out["columns"].append(list(msg.columns.items()))
                out["rowIndex"].append(msg.rowIndex)
                out["value"].append(None)
            else:
                for name in ("logfileName", "logfileOffset", "executeTime", "schemaName",
                             "tableName", "eventType", "columns", "rowIndex"):
                    out[name].append(None)
                out["value"].append(raw)
            out["reason"].append(reason)
        out["msgPartition"] = batch.column("msgPartition")
        out["msgOffset"] = batch.column("msgOffset")
        out["msgTime"] = batch.column("msgTime")
        arrays = [out[name] if isinstance(out[name], pa.Array) or isinstance(out[name], pa.ChunkedArray)
                  else pa.array(out[name], type=_DECODED_ARROW.field(name).type)
                  for name in _DECODED_ARROW.names]
        yield pa.RecordBatch.from_arrays(arrays, schema=_DECODED_ARROW)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode ``(msgPartition, msgOffset, msgTime, value)`` rows.

    Every input row comes out once. Decoded rows carry the envelope fields and
    a null ``reason``; undecodable rows keep their ``value`` and carry a reason.
    """
    return (messages.select("msgPartition", "msgOffset", "msgTime", "value")
            .mapInArrow(_decode_batches, DECODED_SCHEMA))


_ENCODED_ARROW = pa.schema([("logfileName", pa.string()), ("logfileOffset", pa.int64()),
                            ("rowIndex", pa.int32()), ("value", pa.binary())])


def _encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cls = envelope_class()
    for batch in batches:
        rows = batch.to_pylist()
        encoded = []
        for row in rows:
            msg = cls()
            msg.logfileName = row["logfileName"] or ""
            msg.logfileOffset = row["logfileOffset"] or 0
            msg.executeTime = row["executeTime"] or 0
            msg.schemaName = row["schemaName"] or ""
            msg.tableName = row["tableName"] or ""
            msg.eventType = row["eventType"] or ""
            msg.rowIndex = row["rowIndex"] or 0
            for key, value in (row["columns"] or []):
                msg.columns[key] = value if value is not None else ""
            encoded.append(msg.SerializeToString())
        yield pa.RecordBatch.from_arrays(
            [batch.column("logfileName"), batch.column("logfileOffset"), batch.column("rowIndex"),
             pa.array(encoded, type=pa.binary())], schema=_ENCODED_ARROW)


def encode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Encode envelope rows as change-topic message bytes (``logfileName, logfileOffset, rowIndex, value``)."""
    cols = ["logfileName", "logfileOffset", "executeTime", "schemaName", "tableName", "eventType",
            "columns", "rowIndex"]
    return envelopes.select(*cols).mapInArrow(
        _encode_batches, "logfileName string, logfileOffset bigint, rowIndex int, value binary")
