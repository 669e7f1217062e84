"""Customer, stock and search jobs against plain Python on small made-up rows, and the repair of stored lines."""

import datetime as dt

from pyspark.sql import functions as F

from tidemart.plans import clicks, customers
from tidemart.streaming.warehouse import order_detail_repair

DAY = 86_400_000


def test_profiles(spark):
    orders = spark.createDataFrame(
        [(1, 7, 1, 10.0, "2026-03-02"), (2, 7, 0, 99.0, "2026-03-05"), (3, 7, 1, None, None), (4, 8, 0, 5.0, "x"), (5, None, 1, 1.0, "y")],
        "orderId long, userId long, isPay int, realTotalMoney double, createTime string")
    lines = spark.createDataFrame(
        [(1, 1, 30, 2, "insert", 1), (1, 1, 20, 3, "update", 2), (2, 2, 40, 3, "insert", 1), (3, 3, 50, 9, "insert", 1), (3, 3, 50, 9, "delete", 2),
         (4, 1, 0, 99, "insert", 1), (5, 5, 60, 1, "insert", 1)],
        "ogId long, orderId long, goodsFirstCatId int, goodsNum long, eventType string, pos int")
    carts = spark.createDataFrame([("7",), ("7",), ("guest",), (None,)], "userId string")
    reviews = spark.createDataFrame([("7", 5), ("7", None), ("8", None), ("new", 2)], "userId string, starScore int")
    got = {r.userId: tuple(r)[1:] for r in customers.profiles(orders, lines, carts, reviews).collect()}
    assert got == {"7": (3, 10.0, "2026-03-05", 20, 2, 2, 5.0), "8": (1, 0.0, "x", None, 0, 1, None),
                   "guest": (0, 0.0, None, None, 1, 0, None), "new": (0, 0.0, None, None, 0, 1, 2.0)}


def test_linked_accounts_along_a_long_chain(spark):
    chain = [(100 - i, f"p{i // 2}", f" a{(i + 1) // 2} ") for i in range(40)]
    rows = chain + [(1, None, ""), (2, "  ", None), (3, "a1", "p1"), (4, "x", None), (5, None, "x"), (6, "x", None), (None, "x", None)]
    got = {r.userId: (r.groupId, r.groupSize) for r in customers.linked_accounts(
        spark.createDataFrame(rows, "userId long, userPhone string, userAddress string")).collect()}
    assert got == {user: (61, 40) for user, _, _ in chain} | {i: (i, 1) for i in (1, 2, 3, 5)} | {4: (4, 2), 6: (4, 2)}


def test_search_terms(spark):
    urls = {"/search?q=Red+Shoes": "red shoes", "/search?a=1&q=%C3%A9t%C3%A9&q=x#f": "été", "/search?xq=1": None, "/search?q=": None, "/search?q=+%20": None,
            "/search?q=100%+a": "100% a", "/search?q=%FFx": "%ffx", "/searching?q=a": None, "/search#?q=a": None, "/search?b&q=a%2Bb": "a+b", None: None}
    rows = spark.createDataFrame([(u,) for u in urls], "u string").select("u", clicks.search_term(F.col("u")).alias("term"))
    assert {r.u: r.term for r in rows.collect()} == urls


def test_search_outcomes(spark):
    visits = {"a": ["/goods/1.html", "/search?q=x", "/search?q=X&page=2", "/goods/5.html?r=1", "/search?q=", "/search?q=y", "/cart/add?g=1", "/search?q=x"],
              "b": ["/search?q=x", "/cart/add", "/goods/7.html", "/cart/addon"], "c": ["/cart/add", "/search?q=z", "/goods/x.html"]}
    start = dt.datetime(2026, 3, 1)
    rows = [(ip, start + dt.timedelta(minutes=i // 2), i, 0, url) for ip, pages in visits.items() for i, url in enumerate(pages)]
    rows.append(("c", start + dt.timedelta(hours=2), 9, 0, "/goods/8.html"))
    table = spark.createDataFrame(rows, "ip string, eventTime timestamp_ntz, msgOffset long, msgPartition int, requestUrl string")
    assert sorted(tuple(r) for r in clicks.searches_by_outcome(table).collect()) == [("x", 3, 2, 1), ("y", 1, 0, 1), ("z", 1, 0, 0)]


def test_orders_are_read_once_to_link_accounts(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    kind = "userId bigint, userPhone string, userAddress string"
    orders = spark.createDataFrame([(1, "555", "a"), (2, "555", "b"), (3, None, "c")], kind).mapInArrow(counted, kind)
    assert sorted(map(tuple, customers.linked_accounts(orders).collect())) == [(1, 1, 2), (2, 1, 2), (3, 3, 1)]
    assert read.value == 3
