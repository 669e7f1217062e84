import random

from pyspark.sql import functions as F

from tidemart.operators import dimensions
from tidemart.operators.lookups import found_or, lookup_at_position, lookup_at_time

ENV_SCHEMA = ("logfileName string, logfileOffset bigint, executeTime bigint, schemaName string, tableName string, "
              "eventType string, columns map<string,string>, rowIndex int")


def change(offset, event, key, name, time=None, row=0):
    image = {"catId": key, "parentId": "0", "catName": name, "cat_level": "1"}
    return ("mysql-bin.000001", offset, time if time is not None else offset, "shopdb", "goods_cats", event,
            image, row)


def brute_state(source, changes):
    state = {k: n for k, n in source}
    for _, _, _, _, _, event, image, _ in sorted(changes, key=lambda c: (c[1], c[7])):
        if event in ("insert", "update"):
            state[image["catId"]] = image["catName"]
        elif event == "delete":
            state.pop(image["catId"], None)
    return state


def current_state(spark, source, changes):
    src = spark.createDataFrame([(int(k), 0, n, 1) for k, n in source],
                                "catId bigint, parentId bigint, catName string, cat_level int")
    env = spark.createDataFrame(changes, ENV_SCHEMA)
    rows = dimensions.current(dimensions.entries(src, env, "goods_cats")).select("dimKey", "name").collect()
    return {r.dimKey: r.name for r in rows}


def test_latest_wins_with_tombstones_any_order_and_copies(spark):
    source = [("1", "a"), ("2", "b"), ("7", "g")]
    changes = [change(10, "update", "1", "a2"), change(20, "delete", "1", "a2"), change(30, "insert", "1", "a3"),
               change(40, "delete", "2", "b"), change(50, "update", "9", "new"), change(60, "alter", "7", "x"),
               change(70, "update", "007", "padded")]
    want = brute_state(source, changes)
    assert want["1"] == "a3" and "2" not in want and want["007"] == "padded" and want["7"] == "g"
    shuffled = changes * 2
    random.Random(3).shuffle(shuffled)
    assert current_state(spark, source, shuffled) == want
    # An older change arriving late does not revive a deleted key.
    late = changes + [change(35, "update", "2", "old")]
    assert "2" not in current_state(spark, source, late)


def test_asof_lookups_match_brute_force(spark):
    source = [("1", "a")]
    changes = [change(10, "update", "1", "b", time=500), change(20, "update", "1", "c", time=100),
               change(30, "delete", "1", "c", time=900), change(40, "insert", "1", "d", time=900)]
    src = spark.createDataFrame([(1, 0, "a", 1)], "catId bigint, parentId bigint, catName string, cat_level int")
    entries = dimensions.entries(src, spark.createDataFrame(changes, ENV_SCHEMA), "goods_cats")
    # Facts between the changes, by position.
    facts = spark.createDataFrame([(p,) for p in (5, 15, 25, 35, 45)], "p bigint").withColumn(
        "pos", F.struct(F.lit(1).cast("bigint").alias("file"), F.col("p").alias("offset"), F.lit(1).alias("row")))
    got = (lookup_at_position(facts, dimensions.position_versions(entries), F.lit("1"), F.col("pos"), "x", ["catName"])
           .select("p", found_or("x", "catName", "").alias("n")).orderBy("p").collect())
    assert [r.n for r in got] == ["a", "b", "c", "", "d"]
    # Facts by time: the change with the greatest position among those not after t.
    times = [50, 100, 499, 500, 899, 900, 5000]
    tf = spark.createDataFrame([(t,) for t in times], "t bigint")
    got = (lookup_at_time(tf, dimensions.time_versions(entries), F.lit("1"), F.col("t"), "x", ["catName"])
           .select("t", found_or("x", "catName", "").alias("n")).orderBy("t").collect())

    def brute(t):
        visible = [c for c in changes if c[2] <= t]
        return brute_state(source, visible).get("1", "")
    assert [r.n for r in got] == [brute(t) for t in times]


def test_lookups_of_an_often_changed_key_try_few_versions(spark):
    changes = [change(10 * n, "update", "1", f"v{n}", time=1000 * n) for n in range(1, 301)]
    src = spark.createDataFrame([(1, 0, "v0", 1), (2, 0, "other", 1)], "catId bigint, parentId bigint, catName string, cat_level int")
    entries = dimensions.entries(src, spark.createDataFrame(changes, ENV_SCHEMA), "goods_cats")
    by_position, by_time = dimensions.position_versions(entries), dimensions.time_versions(entries)
    for versions in (by_position, by_time):
        assert versions.groupBy("dimKey", "block").count().agg(F.max("count")).first()[0] == dimensions.VERSIONS_PER_BLOCK
    # Before, at and after every change; key 2 never changes, and no key finds nothing.
    facts = spark.createDataFrame([(key, p) for key in ("1", "2", None) for p in range(1, 3020)], "key string, p bigint").withColumn(
        "pos", F.struct(F.lit(1).cast("bigint").alias("file"), F.col("p").alias("offset"), F.lit(0).alias("row")))
    name = found_or("x", "catName", "").alias("n")
    for r in lookup_at_position(facts, by_position, F.col("key"), F.col("pos"), "x", ["catName"]).select("key", "p", name).collect():
        assert r.n == {"1": f"v{min((r.p - 1) // 10, 300)}", "2": "other", None: ""}[r.key]
    for r in lookup_at_time(facts, by_time, F.col("key"), F.col("p") * 100, "x", ["catName"]).select("key", "p", name).collect():
        assert r.n == {"1": f"v{min(r.p // 10, 300)}", "2": "other", None: ""}[r.key]
