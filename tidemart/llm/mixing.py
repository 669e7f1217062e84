"""Mix sources by temperature: smaller sources are repeated until the shares meet a target.

With ``p`` the token shares of the sources, the mix takes each source in
proportion to ``p ** exponent``. Exponent 1 keeps the shares as they are and 0
makes all sources equal. Bisection finds the exponent for a target entropy or
a limit on repetition. Each source is then laid out as passes over its rows,
every pass a new permutation, until its token budget is used up.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from .corpus import SPACES, read_corpus, saved, whole_text

STEPS = 24  # bisection steps: exponents are exact to 2**-24
BROADCAST_SOURCES = 200_000  # sources whose budgets (some 10 MB) are sent to every task; more are joined by shuffle


def token_estimate(text: Column) -> Column:
    """Tokens of a text: one per four bytes besides white space, at least one."""
    return F.greatest(F.lit(1), F.ceil(F.octet_length(F.translate(text, SPACES, "")) / 4)).cast("long")


def _bisect(enough: Callable[[float], bool]) -> tuple[float, float]:
    """The last exponent found where ``enough`` is false and the first where it is true."""
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if enough(middle) else (middle, high)
    return low, high


def find_exponent(totals: DataFrame, target_entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The exponent for ``totals``, which has one row (``tokens``) per source.

    ``target_entropy`` is relative: 1 means equal shares. ``max_repeats``
    limits how often the smallest source comes while the largest comes once;
    where both are given and clash, this limit holds. Each step is one small
    aggregation; no source comes to the driver. One source gives exponent 1.
    """
    n, total, largest, smallest = totals.agg(
        F.count("*"), F.sum("tokens"), F.max("tokens"), F.min("tokens")).first()
    if n < 2 or largest == smallest:
        return 1.0

    def entropy(exponent: float) -> float:
        weight = F.pow(F.col("tokens") / float(total), F.lit(exponent))
        z, s = totals.agg(F.sum(weight), F.sum(weight * F.log(weight))).first()
        return (log(z) - s / z) / log(n)

    exponent = 0.0
    if target_entropy is not None:
        exponent = 1.0 if entropy(1.0) >= target_entropy else _bisect(lambda e: entropy(e) < target_entropy)[0]
    if max_repeats is not None and (largest / smallest) ** (1 - exponent) > max_repeats:
        exponent = _bisect(lambda e: (largest / smallest) ** (1 - e) <= max_repeats)[1]
    return exponent


def source_budgets(rows: DataFrame, target_entropy: float | None = None, max_repeats: float | None = None,
                   budget_tokens: int | None = None) -> tuple[DataFrame, int]:
    """Budgets per source (``source, weight, passes, cutoff``) and the number of sources.

    ``rows`` has ``source, tokens, place``; ``place`` orders a source's rows
    in its last, partial pass. A row is in that pass when its place is at most
    ``cutoff``. Without ``budget_tokens`` the mix is as small as it can be
    with every row in it at least once.
    """
    totals = saved(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    exponent = find_exponent(totals, target_entropy, max_repeats)
    weight = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    n, z, cover = totals.agg(F.count("*"), F.sum(weight), F.max(F.col("tokens") / weight)).first()
    if not n:
        return totals.select("source", F.lit(0.0).alias("weight"), F.lit(0).cast("long").alias("passes"),
                             F.lit(-1).cast("long").alias("cutoff")), 0
    scale = cover if budget_tokens is None else budget_tokens / z
    # A rounding error must not cost the last row of a full pass.
    passes = F.floor(F.lit(scale) * weight / F.col("tokens") + 1e-9)
    budgets = totals.select("source", (weight / z).alias("weight"), passes.alias("passes"),
                            (F.lit(scale) * weight - passes * F.col("tokens")).alias("rest"))

    # The partial pass ends inside one block of places; only that block's rows are summed one by one.
    block = F.shiftrightunsigned("place", 51)
    by_source = Window.partitionBy("source").orderBy("block")
    blocks = (rows.groupBy("source", block.alias("block")).agg(F.sum("tokens").alias("tokens"))
              .withColumn("before", F.sum("tokens").over(by_source) - F.col("tokens")))
    last = (blocks.join(budgets, blocks["source"].eqNullSafe(budgets["source"])).where("before < rest")
            .groupBy(blocks["source"].alias("source"))
            .agg(F.max("block").alias("block"), F.max_by(F.col("rest") - F.col("before"), "block").alias("left")))
    inside = rows.withColumn("block", block).alias("r").join(
        last.alias("l"), F.col("r.source").eqNullSafe(F.col("l.source")) & (F.col("r.block") == F.col("l.block")))
    running = Window.partitionBy("r.source", "r.block").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    ends = (inside.withColumn("so_far", F.coalesce(F.sum("tokens").over(running), F.lit(0)))
            .where("so_far < left").groupBy(F.col("r.source").alias("source")).agg(F.max("place").alias("cutoff")))
    return saved(budgets.alias("b").join(ends.alias("e"), F.col("b.source").eqNullSafe(F.col("e.source")), "left")
                 .select("b.source", "weight", "passes", F.coalesce("cutoff", F.lit(-1)).alias("cutoff"))), n


def _with_copies(docs: DataFrame, id_column: str, source_column: str, text_column: str, seed: int,
                 **targets) -> DataFrame:
    """``row`` (all columns), ``tokens``, ``weight`` and ``copies`` for every row of ``docs``."""
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column)), 1)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(source_column).alias("source"),
                       token_estimate(whole_text(text_column)).alias("tokens"), place.alias("place"))
    budgets, n = source_budgets(saved(rows.select("source", "tokens", "place")), **targets)
    if n <= BROADCAST_SOURCES:
        budgets = F.broadcast(budgets)
    return (rows.alias("r").join(budgets.alias("b"), F.col("r.source").eqNullSafe(F.col("b.source")))
            .select("row", "tokens", "weight",
                    (F.col("passes") + (F.col("place") <= F.col("cutoff")).cast("long")).alias("copies")))


def mixing_plan(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source",
                text_column: str = "text", seed: int = 7, **targets) -> DataFrame:
    """How often each row enters the mix: ``doc_id, source, n_tokens, weight, copies``.

    ``targets`` are those of ``source_budgets``. Rows without a source form a
    source of their own. Null and empty texts count one token. Rows that
    repeat an id share its place in the permutation. An empty table gives an
    empty plan. A source of any size is summed in blocks, never in one task.
    """
    return _with_copies(docs, id_column, source_column, text_column, seed, **targets).select(
        F.col(f"row.{id_column}").alias("doc_id"), F.col(f"row.{source_column}").alias("source"),
        F.col("tokens").alias("n_tokens"), "weight", "copies")


def mixed(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
          seed: int = 7, **targets) -> DataFrame:
    """The mix itself: the rows of ``docs``, repeated as planned, as one random permutation."""
    laid = (_with_copies(docs, id_column, source_column, text_column, seed, **targets).where("copies > 0")
            .select("row", F.explode(F.expr("sequence(1, copies)")).alias("pass")))
    order = laid.withColumn("order", F.xxhash64(F.lit(seed), F.col(f"row.{id_column}"), "pass"))
    return order.repartition("order").sortWithinPartitions("order").select("row.*")


def documents_source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Mixing plan of the whole ``documents`` table.

    Shares are as even as they can be when no source is repeated more than twice.
    """
    return mixing_plan(read_corpus(spark, base), max_repeats=2.0)
