"""Many-to-one lookups of facts into dimension versions, with defaults on a miss.

A lookup is a left equi-join on the key text and the block of versions, plus a
validity residual (position or event time). A fact's block is found by binary
search in the starts of its key's blocks, so the cost of a fact doesn't grow
with the number of changes that its key has seen. Spark broadcasts the dimension side while its size
in bytes is under ``spark.sql.autoBroadcastJoinThreshold``; above it the join
shuffles on the key, and adaptive execution splits a hot key's fact partitions.

Each lookup adds raw columns ``_{prefix}_*`` in a single join; callers read
them through :func:`found`, :func:`attr`, :func:`found_or` and
:func:`next_key` and project the output once at the end, which keeps the
logical plan small however long the lookup chain.

Miss semantics: a missing (or deleted) dimension row yields defaults, never
a per-column coalesce, so a found row's null attribute stays null. A missed
lookup passes a null key to the next one, which therefore finds nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, functions as F

def found(prefix: str) -> Column:
    """The lookup found a present (not deleted) dimension row."""
    return F.col(f"_{prefix}_vkey").isNotNull() & F.coalesce(~F.col(f"_{prefix}_deleted"), F.lit(False))


def attr(prefix: str, name: str) -> Column:
    """A looked-up attribute; null when the row was not found."""
    return F.when(found(prefix), F.col(f"_{prefix}_a_{name}"))


def found_or(prefix: str, name: str, default) -> Column:
    """The looked-up attribute when its row was found (nulls kept), else ``default``."""
    return F.when(found(prefix), F.col(f"_{prefix}_a_{name}")).otherwise(F.lit(default))


def next_key(prefix: str, name: str) -> Column:
    """Key text for the next lookup in a chain: null (finds nothing) when this row was missing."""
    return attr(prefix, name).cast("string")


def _side(versions: DataFrame, prefix: str, attrs: Sequence[str]) -> DataFrame:
    return versions.select(
        F.col("dimKey").alias(f"_{prefix}_vkey"),
        *[F.col(c).alias(f"_{prefix}_{c}") for c in versions.columns if c not in ("dimKey", "attrs")],
        *[F.col(f"attrs.{a}").alias(f"_{prefix}_a_{a}") for a in attrs])


def _with_block(facts: DataFrame, versions: DataFrame, start: str, key: Column, begun: Callable[[Column], Column],
                prefix: str) -> DataFrame:
    """Add ``_{prefix}_at``: the last block of the key's versions whose start has ``begun`` for the fact.

    Only keys with several blocks have starts to search. They are broadcast:
    one value for every ``VERSIONS_PER_BLOCK`` changes of such a key.
    """
    starts = F.col(f"_{prefix}_starts")
    many = (versions.where("block > 0").groupBy("dimKey", "block").agg(F.min(start).alias("start"))
            .groupBy(F.col("dimKey").alias(f"_{prefix}_many")).agg(F.sort_array(F.collect_list("start")).alias(f"_{prefix}_starts")))
    block = F.aggregate(F.array(*[F.lit(2 ** n) for n in range(25, -1, -1)]), F.lit(0),
                        lambda at, step: F.when(begun(F.get(starts, at + step - 1)), at + step).otherwise(at))
    return (facts.join(F.broadcast(many), key == F.col(f"_{prefix}_many"), "left")
            .withColumn(f"_{prefix}_at", F.when(starts.isNull(), 0).otherwise(block)).drop(f"_{prefix}_many", f"_{prefix}_starts"))


def lookup_at_position(facts: DataFrame, versions: DataFrame, key: Column, pos: Column, prefix: str,
                       attrs: Sequence[str]) -> DataFrame:
    """Look up ``key`` in position versions as the dimension stood just before ``pos``."""
    side = _side(versions, prefix, attrs)
    cond = ((key == F.col(f"_{prefix}_vkey")) & (F.col(f"_{prefix}_at") == F.col(f"_{prefix}_block"))
            & (F.col(f"_{prefix}_fromPos") < pos)
            & (F.col(f"_{prefix}_toPos").isNull() | (pos <= F.col(f"_{prefix}_toPos"))))
    return _with_block(facts, versions, "fromPos", key, lambda start: start < pos, prefix).join(side, cond, "left")


def lookup_at_time(facts: DataFrame, versions: DataFrame, key: Column, at: Column, prefix: str,
                   attrs: Sequence[str]) -> DataFrame:
    """Look up ``key`` in time versions as the dimension stood at epoch-millisecond ``at``."""
    side = _side(versions, prefix, attrs)
    cond = ((key == F.col(f"_{prefix}_vkey")) & (F.col(f"_{prefix}_at") == F.col(f"_{prefix}_block"))
            & (F.col(f"_{prefix}_fromTime") <= at)
            & (F.col(f"_{prefix}_toTime").isNull() | (at < F.col(f"_{prefix}_toTime"))))
    return _with_block(facts, versions, "fromTime", key, lambda start: start <= at, prefix).join(side, cond, "left")


def lookup_current(facts: DataFrame, current: DataFrame, key: Column, prefix: str, attrs: Sequence[str]) -> DataFrame:
    """Look up ``key`` in the current state of a dimension (rows with ``dimKey`` and ``attrs``)."""
    versions = current.select("dimKey", F.lit(False).alias("deleted"), "attrs")
    side = _side(versions, prefix, attrs)
    return facts.join(side, key == F.col(f"_{prefix}_vkey"), "left")
