from pyspark.sql import functions as F

from tidemart.functions.ip import ip_to_number, number_to_ip
from tidemart.functions.times import normalize_epoch_time, normalize_log_time
from tidemart.functions.urls import url_host


def brute_ip(text):
    if text is None:
        return None
    parts = text.split(".")
    if len(parts) != 4 or not all(p.isascii() and p.isdigit() and 1 <= len(p) <= 3 for p in parts):
        return None
    values = [int(p) for p in parts]
    if any(v > 255 for v in values):
        return None
    return values[0] * 16777216 + values[1] * 65536 + values[2] * 256 + values[3]


def test_ip_to_number_matches_brute_force(spark):
    texts = ["1.2.3.4", "0.0.0.0", "255.255.255.255", "300.12.1.9", "10.2", " 1.2.3.4", "1.2.3.4 ",
             "2001:db8::1", "01.002.3.4", "1.2.3.4.5", "-1.2.3.4", "1..3.4", "", None, "256.0.0.1", "1.2.3.1234"]
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    rows = df.select("ip", ip_to_number(F.col("ip")).alias("n"),
                     number_to_ip(ip_to_number(F.col("ip"))).alias("d")).collect()
    for row in rows:
        assert row.n == brute_ip(row.ip), row.ip
        if row.n is not None:
            assert brute_ip(row.d) == row.n
            assert row.d == ".".join(str(int(p)) for p in row.ip.split("."))
        else:
            assert row.d is None


def test_addresses_and_log_times_are_matched_once(spark):
    texts = spark.range(1).select(F.col("id").cast("string").alias("t"))
    for value in (ip_to_number, normalize_log_time):
        plan = texts.select(value(F.col("t")).alias("v"))._jdf.queryExecution().optimizedPlan().toString().lower()
        assert plan.count("rlike") + plan.count("regexp_extract") == 1, plan


# Expected splits of location labels: (label, click province, cart province, city).
LABELS = [
    ("广东省深圳市", "广东省", "广东省", "深圳市"),
    ("北京市海淀区", "北京市", "北京市", "海淀区"),
    ("上海市", "上海市", "上海", ""),
    ("广东省", "广东省市", "广东省", ""),
    ("广西南宁市", "广西南宁市", "广西南宁", ""),
    ("美国", "美国市", "美国", ""),
    ("未知国家", "未知国家市", "未知国家", ""),
    ("", "市", "", ""),
]


def test_log_time_ignores_zone_and_uses_24_hours(spark):
    cases = [("05/Sep/2010:11:27:50 +0200", "2010-09-05 11:27:50"),
             ("05/Sep/2010:12:27:50 +0200", "2010-09-05 12:27:50"),
             ("01/Mar/2026:00:00:01 +0800", "2026-03-01 00:00:01"),
             ("30/Feb/2026:10:00:00 +0800", None),
             ("05/sep/2010:11:27:50 +0200", None),
             ("05/Sep/2010:24:27:50 +0200", None),
             ("00/Sep/2010:11:27:50 +0200", None),
             ("05/Sep/2010:11:27:50", "2010-09-05 11:27:50"),
             ("garbage", None), ("", None)]
    df = spark.createDataFrame(cases, "t string, want string")
    for row in df.select("want", normalize_log_time(F.col("t")).alias("got")).collect():
        assert row.got == row.want


def test_epoch_time_in_two_zones(spark):
    df = spark.createDataFrame([(1576479746005,), (0,), (-1,)], "ms bigint")
    rows = df.select(normalize_epoch_time(F.col("ms")).alias("utc"),
                     normalize_epoch_time(F.col("ms"), "Asia/Shanghai").alias("sh")).collect()
    assert (rows[0].utc, rows[0].sh) == ("2019-12-16 07:02:26", "2019-12-16 15:02:26")
    assert rows[1].utc == "1970-01-01 00:00:00"
    assert rows[2].utc == "1969-12-31 23:59:59"


def test_url_host(spark):
    cases = [("http://www.example.com/A00n", "www.example.com"), ("http://ads.x.test:8080/p", "ads.x.test"),
             ("HTTPS://User:pw@Shop.Test:443?x=1", "Shop.Test"), ("https://点评.示例.test/s?kw=x", "点评.示例.test"),
             ("shopapp://goods/1", "goods"), ("-", None), ("no scheme here", None), ("http:///path", None),
             (None, None)]
    df = spark.createDataFrame(cases, "u string, want string")
    for row in df.select("want", url_host(F.col("u")).alias("got")).collect():
        assert row.got == row.want
