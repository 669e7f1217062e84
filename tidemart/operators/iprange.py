"""IPv4 range table: cleaning, overlap removal, range join and label search.

The range join is an equi-join on /16 buckets: each prepared range is
exploded into the /16 blocks it touches (disjoint ranges give at most
``ranges + 65,536`` rows), facts join on ``ip >> 16`` and a ``between``
residual picks the one range. This plans as a hash join instead of a
nested loop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.ip import ip_to_number, number_to_ip
from ..session import checkpointed

UNKNOWN_COUNTRY = "未知国家"  # unknown country
UNKNOWN_AREA = "未知地区"  # unknown area
LOCAL_NETWORK = "本机或本网络"  # local machine or local network
PLACEHOLDER_AREA = "CZ88.NET"  # carrier placeholder text of the range file

BUCKET_BITS = 16
_ORDER = ["beginIp", "endIp", "country", "area"]


def numeric_ranges(raw: DataFrame) -> DataFrame:
    """Raw dotted ranges as numbers; invalid bounds or begin > end are left out.

    Exact copies are collapsed into one row with a ``copies`` count.
    """
    ranges = raw.select(ip_to_number(F.col("beginIp")).alias("beginIp"),
                        ip_to_number(F.col("endIp")).alias("endIp"), "country", "area")
    ranges = ranges.where(F.col("beginIp").isNotNull() & F.col("endIp").isNotNull()
                          & (F.col("beginIp") <= F.col("endIp")))
    return ranges.groupBy(*_ORDER).agg(F.count(F.lit(1)).alias("copies"))


def _prior_max(ranges: DataFrame, member: str, value: str, out: str) -> DataFrame:
    """For every range, the max ``value`` over earlier member ranges in (begin, end) order.

    Two levels keep this distributed: a window per /16 bucket of ``beginIp``
    covers earlier rows of the same bucket, and a carry table with one row
    per non-empty bucket (at most 65,536, whatever the data size) covers
    earlier buckets.
    """
    bucket = F.shiftright(F.col("beginIp"), BUCKET_BITS)
    ranges = ranges.withColumn("_b", bucket)
    member_value = F.when(F.col(member), F.col(value))
    within = F.max(member_value).over(
        Window.partitionBy("_b").orderBy(*[F.col(c).asc_nulls_first() for c in _ORDER])
        .rowsBetween(Window.unboundedPreceding, -1))
    carry = (ranges.groupBy("_b").agg(F.max(member_value).alias("_bmax"))
             .select("_b", F.max("_bmax").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
                     .alias("_carry")))
    return (ranges.withColumn("_within", within)
            .join(F.broadcast(carry), "_b")
            .withColumn(out, F.greatest("_within", "_carry"))
            .drop("_b", "_within", "_carry"))


def _next_begin(heads: DataFrame) -> DataFrame:
    """``beginIp, _next`` for every range that another one begins after: the smallest begin above its end.

    As in ``_prior_max``, a window per /16 bucket and one row per bucket do it.
    """
    points = (heads.select(F.col("beginIp").alias("_at"), F.lit(True).alias("_is_begin"), "beginIp")
              .unionByName(heads.select(F.col("endIp").alias("_at"), F.lit(False).alias("_is_begin"), "beginIp"))
              .withColumn("_b", F.shiftright("_at", BUCKET_BITS)))
    begin = F.when(F.col("_is_begin"), F.col("_at"))
    above = Window.partitionBy("_b").orderBy(F.col("_at").desc(), "_is_begin").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = points.groupBy("_b").agg(F.min(begin).alias("_least")).select("_b", F.min("_least").over(later).alias("_carry"))
    return (points.withColumn("_within", F.min(begin).over(above)).where(~F.col("_is_begin"))
            .join(F.broadcast(carry), "_b").select("beginIp", F.coalesce("_within", "_carry").alias("_next"))
            .where(F.col("_next").isNotNull()))


def keep_non_overlapping(ranges: DataFrame) -> DataFrame:
    """Flag ``kept``: in (begin, end) order a range is kept when its begin is
    greater than the end of every range kept before it.

    Of the ranges with one begin only the first can be kept, and the next one
    kept is the first to begin after its end. That links the ranges into
    chains. A range that begins after all earlier ends is kept in any case, and
    so is the chain from there to the next such range. The chains are followed
    in steps that double each time, so the rounds grow with the logarithm of
    the most ranges kept in one group of overlapping ranges.
    """
    ordered = Window.partitionBy("beginIp").orderBy(*[F.col(c).asc_nulls_first() for c in _ORDER[1:]])
    reached = _prior_max(ranges.withColumn("_all", F.lit(True)), "_all", "endIp", "_reach").drop("_all")
    reached = checkpointed(reached.withColumn("_head", F.row_number().over(ordered) == 1))
    heads = reached.where("_head")
    kept = heads.where("_reach is null or beginIp > _reach").select("beginIp")
    links = checkpointed(_next_begin(heads).join(kept.select(F.col("beginIp").alias("_next")), "_next", "left_anti"))
    while not (more := checkpointed(links.join(kept, "beginIp", "left_semi").select(F.col("_next").alias("beginIp")))).isEmpty():
        kept = checkpointed(kept.unionByName(more))
        onward = links.select(F.col("beginIp").alias("_next"), F.col("_next").alias("_after"))
        links = checkpointed(links.join(onward, "_next").select("beginIp", F.col("_after").alias("_next")))
    flagged = reached.join(kept.withColumn("_kept", F.lit(True)), "beginIp", "left")
    return checkpointed(flagged.select(*ranges.columns, (F.col("_head") & F.col("_kept").isNotNull()).alias("kept")))


def clean_area(area: Column) -> Column:
    """Null area -> unknown area; the placeholder carrier text -> local network; others unchanged."""
    return (F.when(area.isNull(), F.lit(UNKNOWN_AREA))
            .when(F.trim(area) == PLACEHOLDER_AREA, F.lit(LOCAL_NETWORK))
            .otherwise(area))


def flagged_ranges(raw: DataFrame) -> DataFrame:
    return keep_non_overlapping(numeric_ranges(raw))


def prepare_ranges(raw: DataFrame) -> DataFrame:
    """Numeric, non-overlapping ranges with cleaned area labels (one row per kept range)."""
    return (flagged_ranges(raw).where(F.col("kept"))
            .select("beginIp", "endIp", "country", clean_area(F.col("area")).alias("area")))


def overlapping_ranges(raw: DataFrame) -> DataFrame:
    """Valid ranges left out of the prepared table, with the begin of the last kept range before them.

    Copies of a kept range are listed too (all but one copy).
    """
    flagged = _prior_max(flagged_ranges(raw), "kept", "beginIp", "overlapsBegin")
    dropped_copies = F.when(F.col("kept"), F.col("copies") - 1).otherwise(F.col("copies"))
    own_begin = F.when(F.col("kept"), F.col("beginIp")).otherwise(F.col("overlapsBegin"))
    rows = flagged.select("beginIp", "endIp", "country", "area", own_begin.alias("overlapsBegin"),
                          dropped_copies.alias("_n")).where(F.col("_n") > 0)
    return (rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
            .drop("_n", "_copy"))


def range_buckets(prepared: DataFrame, *more: Column) -> DataFrame:
    """Prepared ranges exploded to the /16 buckets they touch, with ``more`` columns of a range."""
    return prepared.select(
        *more,
        F.explode(F.sequence(F.shiftright("beginIp", BUCKET_BITS), F.shiftright("endIp", BUCKET_BITS)))
        .alias("_bucket"), F.col("beginIp").alias("_begin"), F.col("endIp").alias("_end"),
        F.col("country").alias("_country"), F.col("area").alias("_area"))


def geolocate(facts: DataFrame, ip_number: Column, prepared: DataFrame, prefix: str = "ip",
              parts: Callable[[Column], dict[str, Column]] = lambda country: {}) -> DataFrame:
    """Add ``{prefix}_country``, ``{prefix}_area`` and ``{prefix}_matched`` by inclusive range lookup.

    An invalid IP (null number) or one in no range gets the unknown labels.
    ``parts`` of the country label are added under their names with the prefix. They
    are cut once per range and not once per fact, of which there are far more.
    """
    cut, unknown = parts(F.col("country")), parts(F.lit(UNKNOWN_COUNTRY))
    buckets = range_buckets(prepared, *[part.alias(f"_part_{name}") for name, part in cut.items()])
    facts = facts.withColumn("_ipnum", ip_number)
    cond = ((F.shiftright(F.col("_ipnum"), BUCKET_BITS) == F.col("_bucket"))
            & (F.col("_begin") <= F.col("_ipnum")) & (F.col("_ipnum") <= F.col("_end")))
    joined = facts.join(buckets, cond, "left")
    matched = F.col("_begin").isNotNull()
    return (joined.withColumn(f"{prefix}_country", F.when(matched, F.col("_country")).otherwise(F.lit(UNKNOWN_COUNTRY)))
            .withColumn(f"{prefix}_area", F.when(matched, F.col("_area")).otherwise(F.lit(UNKNOWN_AREA)))
            .withColumns({f"{prefix}_{name}": F.when(matched, F.col(f"_part_{name}")).otherwise(part) for name, part in unknown.items()}
                         | {f"{prefix}_matched": matched})
            .drop("_ipnum", "_bucket", "_begin", "_end", "_country", "_area", *[f"_part_{name}" for name in cut]))


def search_ranges(prepared: DataFrame, text: str) -> DataFrame:
    """Prepared ranges whose country or area contains ``text`` (exact, case-sensitive), dotted bounds, in address order."""
    hit = F.col("country").contains(text) | F.col("area").contains(text)
    return prepared.where(hit).orderBy("beginIp").select(number_to_ip(F.col("beginIp")).alias("beginIp"),
                                      number_to_ip(F.col("endIp")).alias("endIp"), "country", "area")
