"""Tree jobs over current dimensions: category ancestors and shops under organisation nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import dimensions
from ..operators.hierarchy import closure
from .inputs import dimension_entries


def category_closure(spark: SparkSession, base: str) -> DataFrame:
    """Every ancestor of every current product category, keys compared as text."""
    cats = dimensions.current(dimension_entries(spark, base, "goods_cats")).select(
        F.col("dimKey").alias("id"), F.col("attrs.parentId").alias("parent"))
    pairs = closure(cats)
    return pairs.select(F.col("id").alias("catId"), "ancestorId", F.col("depth").cast("int"))


def org_descendant_shops(spark: SparkSession, base: str) -> DataFrame:
    """Distinct shops under every organisation node at any depth, and those placed directly on it."""
    org = dimensions.current(dimension_entries(spark, base, "org")).select(
        F.col("attrs.orgId").alias("orgId"), F.col("attrs.parentId").alias("parentId"),
        F.col("attrs.orgName").alias("orgName"))
    shops = dimensions.current(dimension_entries(spark, base, "shops")).select(
        F.col("attrs.shopId").alias("shopId"), F.col("attrs.areaId").alias("areaId"))
    ancestors = closure(org.select(F.col("orgId").alias("id"), F.col("parentId").alias("parent")))
    with_self = org.select(F.col("orgId").alias("id"), F.col("orgId").alias("ancestorId")).unionByName(
        ancestors.select("id", "ancestorId")).distinct()
    placed = shops.join(with_self, shops["areaId"] == with_self["id"])
    under = placed.groupBy("ancestorId").agg(
        F.count_distinct("shopId").alias("shops"),
        F.count_distinct(F.when(F.col("areaId") == F.col("ancestorId"), F.col("shopId"))).alias("directShops"))
    return (org.join(under, org["orgId"] == under["ancestorId"], "left")
            .select("orgId", "orgName", F.coalesce("shops", F.lit(0)).cast("bigint").alias("shops"),
                    F.coalesce("directShops", F.lit(0)).cast("bigint").alias("directShops")))
