"""Shared inputs of the database jobs: decoded changes and dimension entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import cdc, dimensions
from ..sources.change_topic import decode_change_messages
from ..sources.tables import read_table


def envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Decoded change envelopes with their log position."""
    return cdc.with_position(decode_change_messages(spark, base))


_ENTRIES: dict = {}


def dimension_entries(spark: SparkSession, base: str, dim: str) -> DataFrame:
    """Source rows and change rows of one dimension (one plan per input, reused by every job)."""
    source = read_table(spark, base, dim)
    changes = decode_change_messages(spark, base)
    key = (id(source), id(changes), dim)
    cached = _ENTRIES.get(key)
    if cached is None or cached[0] is not source:
        cached = (source, changes, dimensions.entries(source, changes, dim))
        _ENTRIES[key] = cached
    return cached[2]


def all_dimension_entries(spark: SparkSession, base: str) -> DataFrame:
    out = None
    for dim in ("goods", "shops", "goods_cats", "shop_cats", "org"):
        part = dimension_entries(spark, base, dim).withColumn("attrs", F.to_json("attrs"))
        out = part if out is None else out.unionByName(part)
    return out


def position_versions(spark: SparkSession, base: str, dims) -> dict[str, DataFrame]:
    return {d: dimensions.position_versions(dimension_entries(spark, base, d)) for d in dims}


def time_versions(spark: SparkSession, base: str, dims) -> dict[str, DataFrame]:
    return {d: dimensions.time_versions(dimension_entries(spark, base, d)) for d in dims}
