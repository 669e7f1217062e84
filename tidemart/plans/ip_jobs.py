"""IP range jobs: number conversion, cleaning, overlap report, geolocation, search, label split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.ip import ip_to_number as ip_number_expr, number_to_ip
from ..functions.location import split_location
from ..operators import iprange
from ..operators.events import parse_access_log, parse_cart_events
from ..sources.tables import read_table, require_table


def prepared_ranges(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned range table; fails at once when the range file is missing."""
    return iprange.prepare_ranges(require_table(spark, base, "ip_ranges"))


def prepare_ip_ranges(spark: SparkSession, base: str) -> DataFrame:
    return prepared_ranges(spark, base)


def ip_range_overlaps(spark: SparkSession, base: str) -> DataFrame:
    return iprange.overlapping_ranges(require_table(spark, base, "ip_ranges"))


def client_ips(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-null ip texts of accepted access-log lines and cart events."""
    clicks = parse_access_log(read_table(spark, base, "access_log")).where(F.col("reason").isNull()).select("ip")
    carts = parse_cart_events(read_table(spark, base, "cart_messages")).where(F.col("reason").isNull()).select("ip")
    return clicks.unionByName(carts).where(F.col("ip").isNotNull()).distinct()


def ip_to_number(spark: SparkSession, base: str) -> DataFrame:
    """ip text, its IPv4 number (null when invalid) and the number rendered back."""
    ips = client_ips(spark, base).withColumn("ipNumber", ip_number_expr(F.col("ip")))
    return ips.select("ip", "ipNumber", number_to_ip(F.col("ipNumber")).alias("dotted"))


def geolocate_ips(spark: SparkSession, base: str) -> DataFrame:
    """Country and area label of every client ip by inclusive range lookup."""
    ips = client_ips(spark, base).withColumn("ipNumber", ip_number_expr(F.col("ip")))
    located = iprange.geolocate(ips, F.col("ipNumber"), prepared_ranges(spark, base), "loc")
    return located.select("ip", "ipNumber", F.col("loc_country").alias("country"),
                          F.col("loc_area").alias("area"), F.col("loc_matched").alias("matched"))


def search_ip_ranges(spark: SparkSession, base: str, text: str = "上海") -> DataFrame:
    return iprange.search_ranges(prepared_ranges(spark, base), text)


def location_labels(spark: SparkSession, base: str) -> DataFrame:
    """Distinct country labels of the prepared ranges plus the unknown-country label."""
    labels = prepared_ranges(spark, base).select(F.col("country").alias("label"))
    unknown = spark.range(1).select(F.lit(iprange.UNKNOWN_COUNTRY).alias("label"))
    return labels.unionByName(unknown).distinct()


def split_location_click(spark: SparkSession, base: str) -> DataFrame:
    province, city = split_location(F.col("label"), "市")
    return location_labels(spark, base).select("label", province.alias("province"), city.alias("city"))


def split_location_cart(spark: SparkSession, base: str) -> DataFrame:
    province, city = split_location(F.col("label"), "")
    return location_labels(spark, base).select("label", province.alias("clientProvince"),
                                               city.alias("clientCity"))
