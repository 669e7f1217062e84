"""Dimension state from source snapshots plus the change topic.

Each dimension is rebuilt as a table of *entries*: the source rows (lowest
position, earliest time) followed by change rows with their log position
and execute time. Everything else derives from entries with keyed
aggregations and windows:

* latest state per key (``max_by`` on position; partial aggregation runs
  map-side, so a hot key is pre-reduced before the shuffle),
* tombstones that stay in the entries, so an older change never revives a
  deleted key,
* validity intervals for as-of lookups by log position or by event time, in
  numbered blocks of one key's successive versions, so that a lookup of an often
  changed key need not try them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F

from ..functions.numbers import parse_number
from ..schemas import DIMENSIONS, INTEGER_KEYED

VERSIONS_PER_BLOCK = 64
LONG_MIN = -(2 ** 63)
INT_MIN = -(2 ** 31)


def source_pos():
    """Position of source rows: lower than any change."""
    return F.struct(F.lit(LONG_MIN).alias("file"), F.lit(LONG_MIN).alias("offset"),
                    F.lit(INT_MIN).alias("row"))


def _typed_struct_from_source(df: DataFrame, dim: str):
    return F.struct(*[df[name].cast(kind).alias(name) for name, kind in DIMENSIONS[dim]["typed"]])


def _typed_struct_from_image(dim: str):
    fields = []
    for name, kind in DIMENSIONS[dim]["typed"]:
        text = F.col("columns").getItem(name)
        fields.append((text if kind == "string" else parse_number(text, kind)).alias(name))
    return F.struct(*fields)


def source_entries(source: DataFrame, dim: str) -> DataFrame:
    """Entries of one dimension from its source table (action upsert, lowest position)."""
    spec = DIMENSIONS[dim]
    return source.select(
        F.lit(dim).alias("dimension"),
        source[spec["key"]].cast("string").alias("dimKey"),
        source[spec["name"]].cast("string").alias("name"),
        source[spec["parent"]].cast("string").alias("parentKey"),
        F.lit(False).alias("deleted"),
        _typed_struct_from_source(source, dim).alias("attrs"),
        source_pos().alias("pos"),
        F.lit(None).cast("bigint").alias("logfileNumber"),
        F.lit(None).cast("bigint").alias("logfileOffset"),
        F.lit(None).cast("int").alias("rowIndex"),
        F.lit(LONG_MIN).alias("executeTime"),
    ).where(F.col("dimKey").isNotNull())


def change_entries(envelopes: DataFrame, dim: str) -> DataFrame:
    """Entries of one dimension from decoded change envelopes, copies collapsed by position.

    A change is left out when its key is missing or empty, or, for integer
    keyed dimensions, not an integer of the key column's type.
    """
    spec = DIMENSIONS[dim]
    key_text = F.col("columns").getItem(spec["key"])
    key_ok = key_text.isNotNull() & (key_text != "")
    if dim in INTEGER_KEYED:
        key_ok = key_ok & parse_number(key_text, dict(spec["typed"])[spec["key"]]).isNotNull()
    action = (F.when(F.col("eventType").isin("insert", "update"), F.lit("upsert"))
              .when(F.col("eventType") == "delete", F.lit("delete")))
    number = F.substring_index(F.col("logfileName"), ".", -1).try_cast("bigint")
    entries = (envelopes
               .where((F.col("tableName") == dim) & action.isNotNull() & key_ok)
               .select(
                   F.lit(dim).alias("dimension"),
                   key_text.alias("dimKey"),
                   F.col("columns").getItem(spec["name"]).alias("name"),
                   F.col("columns").getItem(spec["parent"]).alias("parentKey"),
                   (action == "delete").alias("deleted"),
                   _typed_struct_from_image(dim).alias("attrs"),
                   F.struct(F.coalesce(number, F.lit(-1)).alias("file"),
                            F.col("logfileOffset").alias("offset"),
                            F.col("rowIndex").alias("row")).alias("pos"),
                   number.alias("logfileNumber"), "logfileOffset", "rowIndex", "executeTime"))
    return entries.dropDuplicates(["dimension", "logfileNumber", "logfileOffset", "rowIndex"])


def entries(source: DataFrame, envelopes: DataFrame, dim: str) -> DataFrame:
    """Source entries followed by change entries for one dimension."""
    return source_entries(source, dim).unionByName(change_entries(envelopes, dim))


def changelog(envelopes: DataFrame) -> DataFrame:
    """All dimension changes projected to (dimension, action, position, dimKey, name, parentKey)."""
    parts = [change_entries(envelopes, dim).drop("attrs") for dim in DIMENSIONS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("dimension", F.when(F.col("deleted"), "delete").otherwise("upsert").alias("action"),
                      "logfileNumber", "logfileOffset", "rowIndex", "dimKey", "name", "parentKey")


def latest(dim_entries: DataFrame) -> DataFrame:
    """The winning entry per (dimension, dimKey): greatest position, tombstones included."""
    payload = F.struct("deleted", "name", "parentKey", "attrs", "logfileNumber", "logfileOffset", "pos")
    return (dim_entries.groupBy("dimension", "dimKey")
            .agg(F.max_by(payload, F.col("pos")).alias("w"))
            .select("dimension", "dimKey", "w.*"))


def current(dim_entries: DataFrame) -> DataFrame:
    """Present keys only: the latest entry is an upsert."""
    return latest(dim_entries).where(~F.col("deleted"))


def of_keys(dim_entries: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """The entries that a lookup of column ``key`` of a batch of ``facts`` can find.

    Versions are then built for the keys in the batch, and not for the whole dimension.
    """
    keys = facts.select(F.col(key).cast("string").alias("dimKey")).distinct()
    return dim_entries.join(keys, "dimKey", "left_semi")


def _block(successive: WindowSpec) -> Column:
    """The number of a version's block, 0 for the first versions of its key."""
    return F.floor((F.row_number().over(successive) - 1) / VERSIONS_PER_BLOCK).cast("int")


def position_versions(dim_entries: DataFrame) -> DataFrame:
    """Validity intervals in log-position order: entry valid for facts with fromPos < pos <= toPos."""
    w = Window.partitionBy("dimKey").orderBy("pos")
    return dim_entries.select("dimKey", F.col("pos").alias("fromPos"),
                              F.lead("pos").over(w).alias("toPos"), _block(w).alias("block"), "deleted", "attrs")


def time_versions(dim_entries: DataFrame) -> DataFrame:
    """Validity intervals in execute-time order for event-time replay.

    The state at time t is the entry with the greatest position among those
    whose executeTime is not after t. Execute times need not rise with
    position, so a running ``max_by`` over an execute-time range frame picks
    the winner at each distinct time; the winner holds until the next time.
    """
    running = (Window.partitionBy("dimKey").orderBy("executeTime")
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    winners = (dim_entries
               .select("dimKey", "executeTime",
                       F.max_by(F.struct("deleted", "attrs"), F.col("pos")).over(running).alias("w"))
               .dropDuplicates(["dimKey", "executeTime"]))
    nxt = Window.partitionBy("dimKey").orderBy("executeTime")
    return winners.select("dimKey", F.col("executeTime").alias("fromTime"),
                          F.lead("executeTime").over(nxt).alias("toTime"), _block(nxt).alias("block"),
                          F.col("w.deleted").alias("deleted"), F.col("w.attrs").alias("attrs"))
