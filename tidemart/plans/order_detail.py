"""Order-detail job: order lines widened with product, category, shop and geography.

Each line sees the dimensions as they stood at its own log position (source
table plus every dimension change of lower position). All seven lookups are
as-of joins against small version tables, so where
Spark broadcasts them the whole widening runs in one stage with no shuffle
of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..operators.lookups import attr, found, found_or, lookup_at_position, next_key
from ..schemas import ORDER_DETAIL_COLUMNS, ORDER_GOODS_COLUMNS
from .inputs import envelopes, position_versions
from .orders import current_orders, typed_order_goods, create_date

ORDER_DETAIL_DIMS = ("goods", "shops", "org", "goods_cats")
LOOKUPS = ("g", "s", "c", "r", "t3", "t2", "t1")  # product, shop, city, region, and categories from the leaf up


def widen_order_lines(lines: DataFrame, versions: dict[str, DataFrame]) -> DataFrame:
    """Add the 15 looked-up columns to typed order lines carrying ``pos``, and ``found``: which lookups had a row."""
    pos = F.col("pos")
    f = lookup_at_position(lines, versions["goods"], F.col("goodsId").cast("string"), pos, "g",
                           ["goodsName", "shopId", "goodsCatId"])
    f = lookup_at_position(f, versions["shops"], next_key("g", "shopId"), pos, "s",
                           ["shopId", "areaId", "shopName", "shopCompany"])
    f = lookup_at_position(f, versions["org"], next_key("s", "areaId"), pos, "c",
                           ["orgId", "orgName", "parentId"])
    f = lookup_at_position(f, versions["org"], next_key("c", "parentId"), pos, "r", ["orgId", "orgName"])
    f = lookup_at_position(f, versions["goods_cats"], next_key("g", "goodsCatId"), pos, "t3",
                           ["catId", "catName", "parentId"])
    f = lookup_at_position(f, versions["goods_cats"], next_key("t3", "parentId"), pos, "t2",
                           ["catId", "catName", "parentId"])
    f = lookup_at_position(f, versions["goods_cats"], next_key("t2", "parentId"), pos, "t1",
                           ["catId", "catName"])
    return f.select(
        *[c for c in lines.columns],
        found_or("g", "goodsName", "").alias("goodsName"),
        F.when(found("s"), attr("s", "shopId").cast("bigint")).otherwise(F.lit(0).cast("bigint")).alias("shopId_w"),
        cat_id("t3").alias("goodsThirdCatId"), found_or("t3", "catName", "").alias("goodsThirdCatName"),
        cat_id("t2").alias("goodsSecondCatId"), found_or("t2", "catName", "").alias("goodsSecondCatName"),
        cat_id("t1").alias("goodsFirstCatId"), found_or("t1", "catName", "").alias("goodsFirstCatName"),
        found_or("s", "areaId", 0).alias("areaId"),
        found_or("s", "shopName", "").alias("shopName"), found_or("s", "shopCompany", "").alias("shopCompany"),
        found_or("c", "orgId", 0).alias("cityId"), found_or("c", "orgName", "").alias("cityName"),
        found_or("r", "orgId", 0).alias("regionId"), found_or("r", "orgName", "").alias("regionName"),
        F.array(*map(found, LOOKUPS)).alias("found"),
    ).withColumnRenamed("shopId_w", "shopId")


def cat_id(prefix: str):
    """Category id as int when the category was found, else 0."""
    return F.when(found(prefix), attr(prefix, "catId").try_cast("int")).otherwise(0)


def order_detail_rows(spark: SparkSession, base: str) -> DataFrame:
    """Widened accepted order lines with their position columns."""
    changes = envelopes(spark, base)
    lines = typed_order_goods(changes).where(F.col("reason").isNull()).drop("reason")
    return widen_order_lines(lines, position_versions(spark, base, ORDER_DETAIL_DIMS))


def order_detail_wide(spark: SparkSession, base: str) -> DataFrame:
    """One widened 20-column row per accepted order-line change, copies and deletes included."""
    return order_detail_rows(spark, base).select(*ORDER_DETAIL_COLUMNS)


def latest_per_line(rows: DataFrame) -> DataFrame:
    """Keyed order-detail state: the row of the greatest position per ``ogId``."""
    payload = F.struct(*[c for c in ORDER_DETAIL_COLUMNS if c != "ogId"])
    return (rows.groupBy("ogId").agg(F.max_by(payload, F.col("pos")).alias("w"))
            .select("ogId", "w.*"))


def order_detail_store(spark: SparkSession, base: str) -> DataFrame:
    """Latest widened row per order line id (a delete is stored like any other change)."""
    return latest_per_line(order_detail_rows(spark, base))


def complete_lines(stored: DataFrame, versions: dict[str, DataFrame]) -> DataFrame:
    """Look up again what was unknown when a stored line arrived, with the dimensions as they stand now.

    ``stored`` has the order-detail columns, ``pos``, ``found`` and
    ``repaired``. A line with a miss takes its new values, and is marked as
    repaired, if no lookup finds less than before and one finds more. All other
    lines stay as they are, so nothing is lost and a second run changes nothing.
    """
    now = F.struct(F.lit(2 ** 63 - 1).alias("file"), F.lit(2 ** 63 - 1).alias("offset"), F.lit(2 ** 31 - 1).alias("row"))
    complete = F.forall("found", lambda hit: hit)
    line = [c for c, _ in ORDER_GOODS_COLUMNS]
    again = widen_order_lines(stored.where(~complete).select(*line, F.struct(*stored.columns).alias("old"), now.alias("pos")), versions)
    kept = F.forall(F.zip_with("old.found", "found", lambda before, after: ~before | after), lambda hit: hit)
    more = kept & (F.col("found") != F.col("old.found"))
    new = {c: F.col(c) for c in (*ORDER_DETAIL_COLUMNS, "found")} | {"repaired": F.lit(True)}
    return stored.where(complete).unionByName(again.select(
        *[F.when(more, new[c]).otherwise(F.col(f"old.{c}")).alias(c) if c in new else F.col(f"old.{c}").alias(c) for c in stored.columns]))


def sales_by_category_region(spark: SparkSession, base: str) -> DataFrame:
    """Lines, quantity and amount of stored order lines per top category and shop region."""
    return (order_detail_store(spark, base).groupBy("goodsFirstCatName", "regionName")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("goodsNum").alias("quantity"),
                 F.sum(F.col("goodsNum") * F.col("goodsPrice")).alias("amount")))


def top_goods_by_quantity(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The ``top`` products by ordered quantity over stored order lines (ties: smaller goodsId)."""
    totals = order_detail_store(spark, base).groupBy("goodsId").agg(F.sum("goodsNum").alias("quantity"))
    order = [F.col("quantity").desc(), F.col("goodsId").asc()]
    # The top-k is taken per partition first; only ``top`` rows reach the final ranking.
    ranked = totals.orderBy(*order).limit(top)
    return ranked.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                         "goodsId", "quantity")


def shop_daily_sales(spark: SparkSession, base: str) -> DataFrame:
    """Distinct orders, quantity and amount of stored order lines per shop and order date."""
    store = order_detail_store(spark, base)
    orders = current_orders(envelopes(spark, base)).select(
        "orderId", create_date(F.col("createTime")).alias("createDate"))
    return (store.join(orders, "orderId", "left").groupBy("shopId", "createDate")
            .agg(F.count_distinct("orderId").alias("orders"), F.sum("goodsNum").alias("quantity"),
                 F.sum(F.col("goodsNum") * F.col("goodsPrice")).alias("amount")))
