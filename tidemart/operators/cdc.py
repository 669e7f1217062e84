"""Change capture: from fetched log entries to routed, typed change envelopes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.numbers import parse_number, position_number
from ..schemas import DIMENSIONS

DEFAULT_SUBSCRIPTION = (r"shopdb\..*",)
TXN_MARKERS = ("TRANSACTIONBEGIN", "TRANSACTIONEND")
HEADER_COLUMNS = ["entryType", "logfileName", "logfileOffset", "executeTime", "schemaName",
                  "tableName", "eventType"]


def empty_image() -> Column:
    return F.create_map().cast("map<string,string>")


def with_row_count(entries: DataFrame) -> DataFrame:
    """Entry header columns plus ``rowCount``, the number of changed rows the entry holds."""
    return entries.select(*HEADER_COLUMNS, F.coalesce(F.size("rows"), F.lit(0)).cast("int").alias("rowCount"))


def subscription_matches(entries: DataFrame, patterns: Sequence[str] = DEFAULT_SUBSCRIPTION) -> Column:
    """True when ``schemaName.tableName`` matches one of the regular expressions over the whole text."""
    name = F.concat_ws(".", F.coalesce("schemaName", F.lit("")), F.coalesce("tableName", F.lit("")))
    cond = F.lit(False)
    for pattern in patterns:
        cond = cond | name.rlike(rf"^(?:{pattern})\z")
    return cond


def subscription_filter(entries: DataFrame, patterns: Sequence[str] = DEFAULT_SUBSCRIPTION) -> DataFrame:
    """Keep entries of subscribed tables (case-sensitive, anchored regular expressions)."""
    return entries.where(subscription_matches(entries, patterns))


def drop_txn_markers(entries: DataFrame) -> DataFrame:
    """Drop transaction begin and end markers; every other entry is kept."""
    return entries.where(~F.col("entryType").isin(*TXN_MARKERS))


def flatten_rows(entries: DataFrame, with_sizes: bool = False) -> DataFrame:
    """One envelope per changed row of every row-data entry.

    The event type is lower-cased; ``columns`` is the after image for inserts
    and updates, the before image for deletes, and empty otherwise;
    ``rowIndex`` is the row's place in its entry. Runs inside one stage.
    """
    rows = (entries.where(F.col("entryType") == "ROWDATA")
            .select(*HEADER_COLUMNS[1:], F.posexplode("rows").alias("rowIndex", "row")))
    event = F.lower("eventType")
    before = F.coalesce(F.col("row.before"), empty_image())
    after = F.coalesce(F.col("row.after"), empty_image())
    image = (F.when(event.isin("insert", "update"), after)
             .when(event == "delete", before)
             .otherwise(empty_image()))
    cols = [F.col("logfileName"), F.col("logfileOffset"), F.col("executeTime"), F.col("schemaName"),
            F.col("tableName"), event.alias("eventType")]
    if with_sizes:
        return rows.select(*cols, F.col("rowIndex").cast("int").alias("rowIndex"), image.alias("columns"),
                           F.size(before).cast("int").alias("beforeSize"),
                           F.size(after).cast("int").alias("afterSize"))
    return rows.select(*cols, image.alias("columns"), F.col("rowIndex").cast("int").alias("rowIndex"))


def capture(entries: DataFrame, patterns: Sequence[str] = DEFAULT_SUBSCRIPTION) -> DataFrame:
    """Subscription filter, marker removal and flattening: the envelopes to publish."""
    return flatten_rows(drop_txn_markers(subscription_filter(entries, patterns)))


def with_position(envelopes: DataFrame) -> DataFrame:
    """Add ``logfileNumber`` and ``pos``, the sortable log position (file number, offset, row)."""
    number = position_number(F.col("logfileName"))
    return envelopes.withColumn("logfileNumber", number).withColumn(
        "pos", F.struct(F.coalesce(number, F.lit(-1)).alias("file"),
                        F.coalesce(F.col("logfileOffset"), F.lit(-1)).alias("offset"),
                        F.coalesce(F.col("rowIndex"), F.lit(0)).alias("row")))


def route_table(envelopes: DataFrame, table: str) -> DataFrame:
    """Envelopes of one source table by exact name; schema name and event type are not consulted."""
    return envelopes.where(F.col("tableName") == table)


def route_dimensions(envelopes: DataFrame) -> DataFrame:
    """Dimension-table envelopes labelled upsert (insert, update) or delete; other events dropped."""
    action = (F.when(F.col("eventType").isin("insert", "update"), F.lit("upsert"))
              .when(F.col("eventType") == "delete", F.lit("delete")))
    return (envelopes.where(F.col("tableName").isin(*DIMENSIONS) & action.isNotNull())
            .select("tableName", action.alias("action"),
                    position_number(F.col("logfileName")).alias("logfileNumber"),
                    "logfileOffset", "rowIndex", "columns"))


def typed_projection(envelopes: DataFrame, spec: Sequence[tuple[str, str]],
                     required: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Pick ``spec`` fields from the row image and type them, with a reject ``reason``.

    Text fields copy the image value (absent gives null). Numeric fields parse
    plain decimal text; absent or empty gives null, anything else that does
    not parse rejects the row. A ``required`` field must be present and parse.
    Accepted rows have a null ``reason``.
    """
    image, texts, values = F.col("columns"), F.col("_texts"), F.col("_values")
    names = {kind: [name for name, k in spec if k == kind] for kind in dict.fromkeys(kind for _, kind in spec)}
    place = {name: i for i, (name, _) in enumerate(spec)}

    def problems(kind: str) -> Column:
        """Place and reason of every field of one type that is missing or bad."""
        fields = F.array(*[F.struct(F.lit(place[n]).alias("place"), F.lit(n).alias("name"), F.lit(n in required).alias("required"))
                           for n in names[kind]])

        def problem(text: Column, i: Column) -> Column:
            field = F.get(fields, i)
            empty = text.isNull() if kind == "string" else text.isNull() | (text == "")
            reason = (F.when(empty, F.when(field["required"], F.concat(F.lit("missing "), field["name"])))
                      .when(F.get(values[kind], i).isNull(), F.concat(F.lit("bad number in "), field["name"])))
            return F.struct(field["place"].alias("place"), reason.alias("reason"))

        return F.filter(F.transform(texts[kind], problem), lambda found: found["reason"].isNotNull())

    # Arrays by type keep the generated code small: with expressions for each of 51 fields it runs uncompiled.
    # As generated rows the texts are picked once and parsed once, however often they are used.
    picked = F.struct(*[F.transform(F.array(*map(F.lit, of)), lambda name: image[name]).alias(kind) for kind, of in names.items()])
    parsed = F.struct(*[(texts[kind] if kind == "string" else F.transform(texts[kind], lambda text: parse_number(text, kind))).alias(kind)
                        for kind in names])
    reason = F.array_min(F.concat(*map(problems, names)))["reason"]
    return (envelopes.select(*keep, F.explode(F.array(picked)).alias("_texts"))
            .select(*keep, "_texts", F.explode(F.array(parsed)).alias("_values"))
            .select(*keep, *[F.get(values[kind], F.lit(names[kind].index(name))).alias(name) for name, kind in spec],
                    reason.alias("reason")))
