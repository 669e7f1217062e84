"""What is known about customers: profiles from orders, carts and reviews, and accounts that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.components import connected_components
from ..session import checkpointed
from .carts import cart_events
from .inputs import envelopes
from .order_detail import order_detail_rows
from .orders import current_orders, typed_orders
from .reviews import review_events


def favourite_categories(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``userId, favouriteCatId``: the top-level category of which a user's orders hold most pieces.

    ``lines`` are order-detail rows with ``eventType`` and ``pos``, of which the
    latest per line counts unless it stems from a delete. Lines without a known
    category are left out; of equal categories the smaller id wins.
    """
    state = F.struct("orderId", "goodsFirstCatId", "goodsNum", "eventType")
    bought = (lines.groupBy("ogId").agg(F.max_by(state, "pos").alias("w")).select("w.*")
              .where("eventType != 'delete' and goodsFirstCatId != 0").join(orders.select("orderId", "userId"), "orderId"))
    pieces = bought.groupBy("userId", "goodsFirstCatId").agg(F.sum("goodsNum").alias("n"))
    return pieces.groupBy("userId").agg(
        F.max_by("goodsFirstCatId", F.struct("n", -F.col("goodsFirstCatId"))).alias("favouriteCatId"))


def profiles(orders: DataFrame, lines: DataFrame, carts: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per customer found in current orders, accepted cart events or accepted reviews.

    Each source is summed up per customer first, so the union that brings them
    together has a few rows for each, however busy a customer is.
    """
    named = orders.where("userId is not null").withColumn("userId", F.col("userId").cast("string"))
    favourites = favourite_categories(orders.where("userId is not null"), lines)
    parts = [
        named.groupBy("userId").agg(F.count("*").alias("orders"), F.max("createTime").alias("lastOrder"),
                                    F.sum(F.when(F.col("isPay") == 1, F.col("realTotalMoney"))).alias("spent")),
        favourites.withColumn("userId", F.col("userId").cast("string")),
        carts.where("userId is not null").groupBy("userId").agg(F.count("*").alias("cartAdds")),
        reviews.where("userId is not null").groupBy("userId").agg(F.count("*").alias("reviews"), F.avg("starScore").alias("avgStar")),
    ]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    one = {c: F.max(c) for c in ("orders", "spent", "lastOrder", "favouriteCatId", "cartAdds", "reviews", "avgStar")}
    none = {"orders": F.lit(0), "cartAdds": F.lit(0), "reviews": F.lit(0), "spent": F.lit(0.0)}
    return together.groupBy("userId").agg(*[F.coalesce(value, none[c]).alias(c) if c in none else value.alias(c) for c, value in one.items()])


def customer_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Orders, spending, favourite category, cart adds and reviews of every customer."""
    def accepted(events: DataFrame) -> DataFrame:
        return events.where("reason is null")

    orders = current_orders(envelopes(spark, base), ["userId", "isPay", "realTotalMoney", "createTime"])
    return profiles(orders, order_detail_rows(spark, base), accepted(cart_events(spark, base, dedupe=True)),
                    accepted(review_events(spark, base, dedupe=True)))


def linked_accounts(orders: DataFrame) -> DataFrame:
    """``userId, groupId, groupSize``: buyers tied together by phone numbers or addresses, directly or through others.

    Every user of a phone or address is linked to the smallest one, so a value
    that very many share costs a row for each and no pairs. Groups grow along
    chains of any length. ``orders`` are read once, and their distinct contacts kept in the checkpoint folder.
    """
    orders = checkpointed(orders.select("userId", "userPhone", "userAddress").distinct())

    def shared(column: str) -> DataFrame:
        return orders.select("userId", F.lit(column).alias("kind"), F.btrim(column).alias("value"))

    uses = shared("userPhone").unionByName(shared("userAddress")).where("userId is not null and value != ''").distinct()
    first = uses.groupBy("kind", "value").agg(F.min("userId").alias("first"))
    links = uses.join(first, ["kind", "value"]).where("userId != first").select("userId", "first").distinct()
    groups = connected_components(links, "userId", "first")
    users = orders.where("userId is not null").select("userId").distinct()
    grouped = users.join(groups, F.col("userId") == F.col("node"), "left").select(
        "userId", F.coalesce("low", "userId").alias("groupId"))
    sizes = grouped.groupBy("groupId").agg(F.count("*").alias("groupSize"))
    return grouped.join(sizes, "groupId").select("userId", "groupId", "groupSize")


def linked_buyer_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Groups of buyer accounts over every accepted order change, so that an earlier phone or address counts too."""
    return linked_accounts(typed_orders(envelopes(spark, base)).where("reason is null").select("userId", "userPhone", "userAddress"))
