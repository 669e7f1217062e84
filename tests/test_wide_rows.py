"""Widened rows value by value, from a few made-up products, shops, places and categories."""

import pytest

from pyspark.sql import functions as F

from tidemart.operators import dimensions
from tidemart.plans.carts import widen_carts
from tidemart.plans.order_detail import complete_lines, widen_order_lines
from tidemart.schemas import CART_COLUMNS, DIMENSIONS, ORDER_DETAIL_COLUMNS

# Per dimension: log position and time of a change, whether it deletes, and the row's attributes.
CHANGES = {
    "goods": [(0, False, (1, "Lamp", 10, 300, 9.5)), (5, False, (1, "Lamp 2", 10, 300, None)), (8, True, (1, "Lamp 2", 10, 300, None)),
              (0, False, (2, None, 99, 999, 3.0)), (7, False, (3, "Late", 10, 200, 1.0))],
    "shops": [(0, False, (10, 21, "Corner", None))],
    "org": [(0, False, (20, 0, "North", 1)), (0, False, (21, 20, "Town", 2))],
    "goods_cats": [(0, False, ("300", "200", "Desk lamps", "3")), (0, False, ("200", "100", "Lamps", "2")), (0, False, ("100", "0", "Home", "1"))],
    "shop_cats": [(0, False, ("7", "0", "Sale", "1")), (0, False, ("8", "7", None, "2"))],
}
SHOP = (21, "Corner", None, 21, "Town", 20, "North")
NO_SHOP = (0, "", "", 0, "", 0, "")


@pytest.fixture(scope="module")
def entries(spark):
    made = {}
    for dim, rows in CHANGES.items():
        attrs = ", ".join(f"{name}: {kind}" for name, kind in DIMENSIONS[dim]["typed"])
        made[dim] = spark.createDataFrame([(str(row[0]), (1, at, 0), deleted, row, at * 1000) for at, deleted, row in rows],
                                          f"dimKey string, pos struct<file: bigint, offset: bigint, row: int>, deleted boolean, attrs struct<{attrs}>, executeTime bigint")
    return made


def lines(spark, *rows):
    return spark.createDataFrame([(og, 1, product, 2, 0.5, (1, at, 0)) for og, product, at in rows],
                                 "ogId bigint, orderId bigint, goodsId bigint, goodsNum bigint, goodsPrice double, "
                                 "pos struct<file: bigint, offset: bigint, row: int>")


def test_order_lines_see_dimensions_at_their_position(spark, entries):
    versions = {dim: dimensions.position_versions(rows) for dim, rows in entries.items()}
    rows = lines(spark, (1, 1, 5), (2, 1, 6), (3, 1, 9), (4, 2, 1), (5, 3, 6), (6, 3, 8))
    got = {r.ogId: tuple(r)[5:] for r in widen_order_lines(rows, versions).select(*ORDER_DETAIL_COLUMNS).collect()}
    lamp = (10, 300, "Desk lamps", 200, "Lamps", 100, "Home", *SHOP)
    nothing = (0, 0, "", 0, "", 0, "", *NO_SHOP)
    assert got == {1: ("Lamp", *lamp), 2: ("Lamp 2", *lamp), 3: ("", *nothing), 4: (None, *nothing), 5: ("", *nothing),
                   6: ("Late", 10, 200, "Lamps", 100, "Home", 0, "", *SHOP)}


def test_lines_are_completed_once(spark, entries):
    versions = {dim: dimensions.position_versions(rows) for dim, rows in entries.items()}
    rows = widen_order_lines(lines(spark, (2, 1, 6), (4, 2, 1), (5, 3, 6)), versions)
    stored = rows.select(*ORDER_DETAIL_COLUMNS, "pos", "found", F.lit(False).alias("repaired"))
    once = complete_lines(stored, versions)
    got = {r.ogId: (r.goodsName, r.shopName, r.regionName, r.repaired, r.pos.offset) for r in once.collect()}
    assert got == {2: ("Lamp 2", "Corner", "North", False, 6), 4: (None, "", "", False, 1), 5: ("Late", "Corner", "North", True, 6)}
    assert sorted(map(str, complete_lines(once, versions).collect())) == sorted(map(str, once.collect()))


def test_cart_events_see_dimensions_at_their_time(spark, entries):
    versions = {dim: dimensions.time_versions(rows) for dim, rows in entries.items()}
    prepared = spark.createDataFrame([(16777216, 33554431, "广东省深圳市", "a")], "beginIp bigint, endIp bigint, country string, area string")
    events = [("1", 4999, "1.2.3.4"), ("1", 5000, "9.9.9.9"), ("1", 8000, "x"), (None, 9000, None), ("3", 6999, "1.2.3.4")]
    rows = spark.createDataFrame([(0, i, product, "u", 1, "g", at, ip) for i, (product, at, ip) in enumerate(events)],
                                 "msgPartition int, msgOffset bigint, goodsId string, userId string, count int, guid string, addTime bigint, ip string")
    got = [tuple(r)[6:] for r in widen_carts(rows, versions, prepared).orderBy("msgOffset").select(*CART_COLUMNS).collect()]
    place = ("10", "Corner", "20", "North", "21", "Town")
    assert got == [
        (9.5, "Lamp", "Desk lamps", "Lamps", "Home", *place, "广东省", "深圳市"),
        (None, "Lamp 2", "Desk lamps", "Lamps", "Home", *place, "未知国家", ""),
        (0.0, "", "", "", "", "0", "", "0", "", "0", "", "未知国家", ""),
        (0.0, "", "", "", "", "", "", "", "", "", "", "", ""),
        (0.0, "", "", "", "", "0", "", "0", "", "0", "", "广东省", "深圳市")]
