"""Review job and review metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.times import normalize_epoch_time
from ..operators import dimensions
from ..operators.events import parse_comment_events as parse_messages
from ..operators.lookups import found, found_or, lookup_at_time, lookup_current
from ..schemas import COMMENT_COLUMNS
from ..sources.tables import read_table
from .inputs import dimension_entries


def landed_reviews(spark: SparkSession, base: str, dedupe: bool = False) -> DataFrame:
    reviews = read_table(spark, base, "review_messages")
    return reviews.dropDuplicates(["msgPartition", "msgOffset"]) if dedupe else reviews


def review_events(spark: SparkSession, base: str, dedupe: bool = False) -> DataFrame:
    return parse_messages(landed_reviews(spark, base, dedupe))


REVIEW_FIELDS = ["userId", "userName", "orderGoodsId", "starScore", "comments", "assetsViedoJSON",
                 "goodsId", "timestamp"]


def parse_comment_events(spark: SparkSession, base: str) -> DataFrame:
    return review_events(spark, base).where(F.col("reason").isNull()).select(
        "msgPartition", "msgOffset", *REVIEW_FIELDS)


def review_rejects(spark: SparkSession, base: str) -> DataFrame:
    return review_events(spark, base).where(F.col("reason").isNotNull()).select(
        F.lit("review_messages").alias("topic"), "msgPartition", "msgOffset", F.col("json").alias("payload"), "reason")


def comment_rows(spark: SparkSession, base: str, zone: str = "UTC", dedupe: bool = False) -> DataFrame:
    """Accepted reviews with goods name and shop as of the review time, and a formatted time."""
    events = review_events(spark, base, dedupe).where(F.col("reason").isNull())
    versions = dimensions.time_versions(dimension_entries(spark, base, "goods"))
    f = lookup_at_time(events, versions, F.col("goodsId"), F.col("timestamp"), "g", ["goodsName", "shopId"])
    return f.select("msgPartition", "msgOffset", "userId", "userName", "orderGoodsId", "starScore", "comments",
                    "assetsViedoJSON", normalize_epoch_time(F.col("timestamp"), zone).alias("createTime"),
                    "goodsId", found_or("g", "goodsName", "").alias("goodsName"),
                    found_or("g", "shopId", 0).cast("bigint").alias("shopId"), "timestamp")


def comments_wide(spark: SparkSession, base: str, zone: str = "UTC") -> DataFrame:
    """One 10-column row per accepted review, copies included."""
    return comment_rows(spark, base, zone).select(*COMMENT_COLUMNS)


def wide_rows_to_json(spark: SparkSession, base: str) -> DataFrame:
    """Review wide rows as JSON objects; null fields are omitted."""
    return comments_wide(spark, base).select(F.to_json(F.struct(*COMMENT_COLUMNS)).alias("value"))


def goods_lookup_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Product name and shop of the current goods dimension for every accepted review."""
    events = review_events(spark, base).where(F.col("reason").isNull())
    current = dimensions.current(dimension_entries(spark, base, "goods"))
    f = lookup_current(events, current, F.col("goodsId"), "g", ["goodsName", "shopId"])
    return f.select("msgPartition", "msgOffset", "goodsId", found_or("g", "goodsName", "").alias("goodsName"),
                    found_or("g", "shopId", 0).cast("bigint").alias("shopId"), found("g").alias("matched"))


def comments_asof_goods(spark: SparkSession, base: str) -> DataFrame:
    """Each review against the goods dimension at its time and as it stands now."""
    events = review_events(spark, base).where(F.col("reason").isNull())
    entries = dimension_entries(spark, base, "goods")
    f = lookup_at_time(events, dimensions.time_versions(entries), F.col("goodsId"), F.col("timestamp"), "e",
                       ["goodsName", "shopId"])
    f = lookup_current(f, dimensions.current(entries), F.col("goodsId"), "n", ["goodsName", "shopId"])
    return f.select("msgPartition", "msgOffset", "goodsId", "timestamp",
                    found_or("e", "goodsName", "").alias("nameAtEvent"),
                    found_or("e", "shopId", 0).cast("bigint").alias("shopIdAtEvent"),
                    found_or("n", "goodsName", "").alias("nameNow"),
                    found_or("n", "shopId", 0).cast("bigint").alias("shopIdNow"))


def review_score_by_goods(spark: SparkSession, base: str) -> DataFrame:
    rows = comment_rows(spark, base, dedupe=True)
    return (rows.groupBy("goodsId")
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("starScore").alias("avgStar"),
                 F.count(F.when(F.col("starScore") <= 2, 1)).alias("lowScores")))


def low_score_reviews_by_shop(spark: SparkSession, base: str) -> DataFrame:
    rows = comment_rows(spark, base, dedupe=True)
    return (rows.groupBy("shopId")
            .agg(F.count(F.lit(1)).alias("reviews"), F.count(F.when(F.col("starScore") <= 2, 1)).alias("lowScores"))
            .withColumn("lowShare", F.col("lowScores") / F.col("reviews")))
