import random

from pyspark.sql import functions as F

from tidemart.functions.ip import number_to_ip
from tidemart.operators import iprange


def dotted(n):
    if isinstance(n, str):
        return n
    return ".".join(str((n >> s) & 255) for s in (24, 16, 8, 0))


def brute_keep(ranges):
    kept, last_end = [], None
    for r in sorted(ranges, key=lambda r: (r[0], r[1], r[2], r[3] or "")):
        if last_end is None or r[0] > last_end:
            kept.append(r)
            last_end = r[1]
    return kept


def random_ranges(seed, n=120):
    rng = random.Random(seed)
    out, cursor = [], 0
    for i in range(n):
        begin = cursor + rng.randint(1, 3_000_000)
        end = begin + rng.randint(0, 2_000_000)
        out.append((begin, end, f"c{i % 7}", rng.choice(["电信", None, " CZ88.NET ", "CZ88.NET"])))
        cursor = end
        if rng.random() < 0.2:  # an overlapping neighbour, sometimes a chain of them
            b2 = begin + rng.randint(0, max(end - begin, 1))
            out.append((b2, b2 + rng.randint(0, 5_000_000), "overlap", "联通"))
        if rng.random() < 0.05:
            out.append(out[-1])
    return out


def raw_frame(spark, ranges):
    return spark.createDataFrame([(dotted(b), dotted(e), c, a) for b, e, c, a in ranges],
                                 "beginIp string, endIp string, country string, area string")


def test_prepare_keeps_the_greedy_set_and_reports_the_rest(spark):
    ranges = random_ranges(7)
    raw = raw_frame(spark, ranges + [("1.2.3", "1.2.3.4", "bad", None), ("9.9.9.9", "1.1.1.1", "backwards", None)])
    want = brute_keep(ranges)
    got = sorted((r.beginIp, r.endIp, r.country) for r in iprange.prepare_ranges(raw).collect())
    assert got == sorted((b, e, c) for b, e, c, _ in want)
    overlaps = iprange.overlapping_ranges(raw).count()
    assert overlaps + len(want) == len(ranges)


def test_chains_of_overlapping_ranges(spark):
    rng = random.Random(3)
    crowded = [(b := rng.randint(0, 3_000_000), b + rng.choice([0, 9, 9_000, 200_000]), f"c{i % 3}", rng.choice([None, "a"])) for i in range(3000)]
    for ranges in (crowded, [(0, 4_000_000_000, "all", None), *random_ranges(2, 300)], [(5, 9, "c", None)], []):
        got = iprange.prepare_ranges(raw_frame(spark, ranges)).collect()
        assert sorted((r.beginIp, r.endIp, r.country) for r in got) == [r[:3] for r in brute_keep(ranges)]


def test_area_cleaning(spark):
    raw = raw_frame(spark, [(1, 2, "x", None), (3, 4, "x", " CZ88.NET "), (5, 6, "x", "CZ88.NETX"), (7, 8, "x", "铁通")])
    areas = [r.area for r in iprange.prepare_ranges(raw).orderBy("beginIp").collect()]
    assert areas == ["未知地区", "本机或本网络", "CZ88.NETX", "铁通"]


def test_range_join_equals_between_and_plans_no_nested_loop(spark):
    ranges = brute_keep(random_ranges(11, 60))
    prepared = iprange.prepare_ranges(raw_frame(spark, ranges))
    rng = random.Random(5)
    probes = [r[0] for r in ranges[:5]] + [r[1] for r in ranges[-5:]] + [rng.randint(0, 2 ** 32 - 1) for _ in range(300)]
    facts = spark.createDataFrame([(p,) for p in probes] + [(None,)], "n bigint")
    located = iprange.geolocate(facts, F.col("n"), prepared, "loc")
    plan = located._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    got = {r.n: r.loc_country for r in located.collect()}
    for p in probes:
        hit = [c for b, e, c, _ in ranges if b <= p <= e]
        assert got[p] == (hit[0] if hit else "未知国家")
    assert got[None] == "未知国家"


def test_search_includes_last_range(spark):
    ranges = [(10, 20, "上海市", "a"), (30, 40, "北京市", "上海网"), (50, 60, "上海市", "b")]
    found = iprange.search_ranges(iprange.prepare_ranges(raw_frame(spark, ranges)), "上海").collect()
    assert len(found) == 3 and found[0].beginIp == "0.0.0.10"
    assert iprange.search_ranges(iprange.prepare_ranges(raw_frame(spark, ranges)), "").count() == 3
    assert spark.range(1).select(number_to_ip(F.lit(4294967295)).alias("d")).first().d == "255.255.255.255"
