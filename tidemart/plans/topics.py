"""Jobs over the landed topics as a whole: redelivery counts, rejects, time rendering, routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.times import normalize_epoch_time as epoch_text
from ..operators import cdc
from ..sources.change_topic import ENVELOPE_COLUMNS, decode_change_messages
from ..sources.tables import read_table
from .carts import cart_events, cart_rejects
from .clicks import accepted_clicks, click_rejects, goods_page_views
from .order_detail import order_detail_store
from .reviews import review_events, review_rejects

LANDED_TOPICS = ("access_log", "cart_messages", "review_messages", "change_messages")


# Reference SQL (DuckDB): one row per distinct message of each landed topic, with its copies.
DEDUPE_REDELIVERED_SQL = """
SELECT topic, msgPartition, msgOffset, min(msgTime) AS msgTime, count(*) AS copies FROM (
  SELECT 'access_log' AS topic, msgPartition, msgOffset, msgTime FROM access_log
  UNION ALL SELECT 'cart_messages', msgPartition, msgOffset, msgTime FROM cart_messages
  UNION ALL SELECT 'review_messages', msgPartition, msgOffset, msgTime FROM review_messages
  UNION ALL SELECT 'change_messages', msgPartition, msgOffset, msgTime FROM change_messages
) GROUP BY topic, msgPartition, msgOffset
"""


def dedupe_redelivered_messages(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct message of every landed topic, with how many copies landed."""
    out = None
    for topic in LANDED_TOPICS:
        part = (read_table(spark, base, topic).groupBy("msgPartition", "msgOffset")
                .agg(F.min("msgTime").alias("msgTime"), F.count(F.lit(1)).alias("copies"))
                .select(F.lit(topic).alias("topic"), "msgPartition", "msgOffset", "msgTime", "copies"))
        out = part if out is None else out.unionByName(part)
    return out


def event_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Click, cart and review messages that could not be parsed, with the reason."""
    return click_rejects(spark, base).unionByName(cart_rejects(spark, base)).unionByName(review_rejects(spark, base))


def normalize_epoch_time(spark: SparkSession, base: str, zone: str = "UTC") -> DataFrame:
    """Cart addTime and review timestamp rendered as ``yyyy-MM-dd HH:mm:ss`` in ``zone``."""
    carts = cart_events(spark, base).where(F.col("reason").isNull()).select(
        F.lit("cart").alias("source"), "msgPartition", "msgOffset", F.col("addTime").alias("millis"))
    reviews = review_events(spark, base).where(F.col("reason").isNull()).select(
        F.lit("review").alias("source"), "msgPartition", "msgOffset", F.col("timestamp").alias("millis"))
    both = carts.unionByName(reviews)
    return both.withColumn("formatted", epoch_text(F.col("millis"), zone))


def cdc_route_table(spark: SparkSession, base: str, table: str = "order_goods") -> DataFrame:
    """Decoded envelopes of one source table, every event type and copy included."""
    return cdc.route_table(decode_change_messages(spark, base), table).select(*ENVELOPE_COLUMNS)


def goods_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per product text: goods-page views, cart adds and ordered quantity.

    Each measure is pre-aggregated on its own, then the three are unioned
    and summed per goodsId, which needs one shuffle and no outer joins.
    """
    views = goods_page_views(accepted_clicks(spark, base, dedupe=True)).groupBy("goodsId").agg(
        F.count(F.lit(1)).alias("views"))
    adds = (cart_events(spark, base, dedupe=True).where(F.col("reason").isNull() & F.col("goodsId").isNotNull())
            .groupBy("goodsId").agg(F.count(F.lit(1)).alias("cartAdds")))
    ordered = (order_detail_store(spark, base).groupBy(F.col("goodsId").cast("string").alias("goodsId"))
               .agg(F.sum("goodsNum").alias("orderedQuantity")))
    zero = F.lit(0).cast("bigint")
    parts = (views.select("goodsId", "views", zero.alias("cartAdds"), zero.alias("orderedQuantity"))
             .unionByName(adds.select("goodsId", zero.alias("views"), "cartAdds", zero.alias("orderedQuantity")))
             .unionByName(ordered.select("goodsId", zero.alias("views"), zero.alias("cartAdds"),
                                         F.col("orderedQuantity").cast("bigint"))))
    return parts.groupBy("goodsId").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("views", "cartAdds", "orderedQuantity")])
