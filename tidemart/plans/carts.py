"""Cart job and cart metrics.

Cart events see the dimensions as they stood at the event's own time: the
source tables plus every change whose execute time is not after ``addTime``,
applied in log-position order (time-validity versions, see
``operators.dimensions.time_versions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.ip import ip_to_number
from ..functions.location import split_location
from ..functions.times import normalize_epoch_time
from ..operators import iprange
from ..operators.events import parse_cart_events as parse_messages
from ..operators.lookups import attr, found, found_or, lookup_at_time, next_key
from ..schemas import CART_COLUMNS
from ..sources.tables import read_table, require_table
from .inputs import time_versions

CART_DIMS = ("goods", "shops", "org", "goods_cats")


def landed_carts(spark: SparkSession, base: str, dedupe: bool = False) -> DataFrame:
    carts = read_table(spark, base, "cart_messages")
    return carts.dropDuplicates(["msgPartition", "msgOffset"]) if dedupe else carts


def cart_events(spark: SparkSession, base: str, dedupe: bool = False) -> DataFrame:
    """Parsed cart events with topic position and a reject reason."""
    return parse_messages(landed_carts(spark, base, dedupe))


def parse_cart_events(spark: SparkSession, base: str) -> DataFrame:
    return cart_events(spark, base).where(F.col("reason").isNull()).select(
        "msgPartition", "msgOffset", "goodsId", "userId", "count", "guid", "addTime", "ip")


def cart_rejects(spark: SparkSession, base: str) -> DataFrame:
    return cart_events(spark, base).where(F.col("reason").isNotNull()).select(
        F.lit("cart_messages").alias("topic"), "msgPartition", "msgOffset", F.col("json").alias("payload"), "reason")


def widen_carts(events: DataFrame, versions: dict[str, DataFrame], prepared: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add product, category, shop geography and client location to accepted cart events."""
    at = F.col("addTime")
    f = lookup_at_time(events, versions["goods"], F.col("goodsId"), at, "g",
                       ["goodsName", "shopId", "goodsCatId", "shopPrice"])
    f = lookup_at_time(f, versions["shops"], next_key("g", "shopId"), at, "s", ["shopId", "shopName", "areaId"])
    f = lookup_at_time(f, versions["org"], next_key("s", "areaId"), at, "c", ["orgId", "orgName", "parentId"])
    f = lookup_at_time(f, versions["org"], next_key("c", "parentId"), at, "r", ["orgId", "orgName"])
    f = lookup_at_time(f, versions["goods_cats"], next_key("g", "goodsCatId"), at, "t3", ["catName", "parentId"])
    f = lookup_at_time(f, versions["goods_cats"], next_key("t3", "parentId"), at, "t2", ["catName", "parentId"])
    f = lookup_at_time(f, versions["goods_cats"], next_key("t2", "parentId"), at, "t1", ["catName"])
    f = iprange.geolocate(f, ip_to_number(F.col("ip")), prepared, "loc",
                          lambda country: dict(zip(("province", "city"), split_location(country, ""))))
    no_goods = F.col("goodsId").isNull()

    def product(value):
        """A product field: '' for every product field when goodsId is null."""
        return F.when(no_goods, F.lit("")).otherwise(value)

    def id_text(prefix: str, name: str):
        return product(F.when(found(prefix), attr(prefix, name).cast("string")).otherwise(F.lit("0")))

    return f.select(
        "msgPartition", "msgOffset", "goodsId", "userId", "count", "guid",
        normalize_epoch_time(at, zone).alias("addTime"), "ip",
        F.when(no_goods, F.lit(0.0)).otherwise(found_or("g", "shopPrice", 0.0)).alias("goodsPrice"),
        product(found_or("g", "goodsName", "")).alias("goodsName"),
        product(found_or("t3", "catName", "")).alias("goodsCat3"),
        product(found_or("t2", "catName", "")).alias("goodsCat2"),
        product(found_or("t1", "catName", "")).alias("goodsCat1"),
        id_text("s", "shopId").alias("shopId"), product(found_or("s", "shopName", "")).alias("shopName"),
        id_text("r", "orgId").alias("shopProvinceId"), product(found_or("r", "orgName", "")).alias("shopProvinceName"),
        id_text("c", "orgId").alias("shopCityId"), product(found_or("c", "orgName", "")).alias("shopCityName"),
        F.when(F.col("ip").isNull(), F.lit("")).otherwise(F.col("loc_province")).alias("clientProvince"),
        F.when(F.col("ip").isNull(), F.lit("")).otherwise(F.col("loc_city")).alias("clientCity"),
        F.col("addTime").alias("addMillis"))


def cart_rows(spark: SparkSession, base: str, zone: str = "UTC", dedupe: bool = False) -> DataFrame:
    prepared = iprange.prepare_ranges(require_table(spark, base, "ip_ranges"))
    events = cart_events(spark, base, dedupe).where(F.col("reason").isNull())
    return widen_carts(events, time_versions(spark, base, CART_DIMS), prepared, zone)


def cart_wide(spark: SparkSession, base: str, zone: str = "UTC") -> DataFrame:
    """One 19-column row per accepted cart event, copies included."""
    return cart_rows(spark, base, zone).select(*CART_COLUMNS)


def cart_adds_by_category_daily(spark: SparkSession, base: str) -> DataFrame:
    carts = cart_rows(spark, base, "UTC", dedupe=True)
    return (carts.groupBy(F.substring("addTime", 1, 10).alias("day"), "goodsCat1")
            .agg(F.count(F.lit(1)).alias("adds"), F.sum(F.coalesce("count", F.lit(0))).cast("bigint").alias("quantity")))


def cart_adds_by_client_province(spark: SparkSession, base: str) -> DataFrame:
    carts = cart_rows(spark, base, "UTC", dedupe=True)
    return (carts.groupBy("clientProvince", "clientCity")
            .agg(F.count(F.lit(1)).alias("adds"), F.count_distinct("userId").alias("users")))


def cart_quantity_percentiles_approx(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of cart quantity per UTC day.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    day with a hot product still aggregates map-side; ``accuracy`` 10,000
    bounds the rank error to 1/10,000 of the day's events.
    """
    events = cart_events(spark, base, dedupe=True).where(F.col("reason").isNull() & F.col("count").isNotNull())
    day = F.to_date(F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
                    + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                         F.floor(F.col("addTime") / 1000).cast("decimal(18,6)")))
    qs = F.percentile_approx("count", [0.5, 0.9, 0.99], accuracy)
    return (events.groupBy(day.alias("day")).agg(qs.alias("_q"))
            .select("day", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))
