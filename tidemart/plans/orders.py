"""Order jobs: typed orders and order lines, current order state and order metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import cdc
from ..schemas import ORDER_COLUMNS, ORDER_GOODS_COLUMNS
from .inputs import envelopes

ORDER_KEEP = ["msgPartition", "msgOffset", "eventType", "logfileNumber", "logfileOffset", "rowIndex", "pos",
              "executeTime"]


def typed_orders(changes: DataFrame) -> DataFrame:
    """Orders envelopes typed to the 51 order columns, with a reject ``reason``."""
    return cdc.typed_projection(cdc.route_table(changes, "orders"), ORDER_COLUMNS,
                                required=["orderId"], keep=ORDER_KEEP)


def typed_order_goods(changes: DataFrame) -> DataFrame:
    """Order-line envelopes typed to the five line fields; all five are required."""
    return cdc.typed_projection(cdc.route_table(changes, "order_goods"), ORDER_GOODS_COLUMNS,
                                required=[c for c, _ in ORDER_GOODS_COLUMNS], keep=ORDER_KEEP)


def orders_typed(spark: SparkSession, base: str) -> DataFrame:
    """One typed 51-column row per accepted orders change (deletes emit their before image)."""
    typed = typed_orders(envelopes(spark, base))
    return typed.where(F.col("reason").isNull()).select(*[c for c, _ in ORDER_COLUMNS])


def change_row_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Orders, order-line and goods changes rejected for a missing or bad number, with the reason."""
    from .goods import goods_changes

    changes = envelopes(spark, base)
    cols = ["msgPartition", "msgOffset", "logfileNumber", "logfileOffset", "rowIndex", "reason"]
    orders = typed_orders(changes).where(F.col("reason").isNotNull()).select(F.lit("orders").alias("tableName"), *cols)
    lines = typed_order_goods(changes).where(F.col("reason").isNotNull()).select(
        F.lit("order_goods").alias("tableName"), *cols)
    goods = (goods_changes(cdc.with_position(changes.drop("pos", "logfileNumber")))
             .where(F.col("reason").isNotNull())
             .select(F.lit("goods").alias("tableName"), "msgPartition", "msgOffset",
                     F.col("pos.file").alias("logfileNumber"), F.col("pos.offset").alias("logfileOffset"),
                     F.col("pos.row").alias("rowIndex"), "reason"))
    return orders.unionByName(lines).unionByName(goods)


def order_goods_typed(spark: SparkSession, base: str) -> DataFrame:
    """The five typed order-line fields with event type and log position."""
    typed = typed_order_goods(envelopes(spark, base))
    return typed.where(F.col("reason").isNull()).select(
        *[c for c, _ in ORDER_GOODS_COLUMNS], "eventType", "logfileNumber", "logfileOffset", "rowIndex")


CURRENT_COLUMNS = ["orderId", "userId", "orderStatus", "isPay", "totalMoney", "realTotalMoney",
                   "areaId", "createTime", "payTime"]


def current_orders(changes: DataFrame, columns: Sequence[str] = CURRENT_COLUMNS[1:]) -> DataFrame:
    """Latest state per order by log position; orders whose latest change is a delete are left out."""
    typed = typed_orders(changes).where(F.col("reason").isNull())
    payload = F.struct(*columns, (F.col("eventType") == "delete").alias("deleted"))
    return (typed.groupBy("orderId")
            .agg(F.max_by(payload, F.col("pos")).alias("w"),
                 F.count_distinct(F.col("pos")).alias("changes"))
            .where(~F.col("w.deleted"))
            .select("orderId", *[F.col(f"w.{c}").alias(c) for c in columns], "changes"))


def orders_current(spark: SparkSession, base: str) -> DataFrame:
    return current_orders(envelopes(spark, base))


def order_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Current orders and their paid amount per order status."""
    return (orders_current(spark, base).groupBy("orderStatus")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("realTotalMoney"), F.lit(0.0)).alias("realTotalMoney")))


def create_date(create_time) -> F.Column:
    """First ten characters of a ``yyyy-MM-dd ...`` text; null when shorter or null."""
    return F.when(F.length(create_time) >= 10, F.substring(create_time, 1, 10))


def daily_gmv(spark: SparkSession, base: str) -> DataFrame:
    """Orders, paid orders and paid amount per order creation date."""
    paid = F.col("isPay") == 1
    return (orders_current(spark, base)
            .groupBy(create_date(F.col("createTime")).alias("createDate"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(paid, 1)).alias("paidOrders"),
                 F.coalesce(F.sum(F.when(paid, F.col("realTotalMoney"))), F.lit(0.0)).alias("gmv")))
