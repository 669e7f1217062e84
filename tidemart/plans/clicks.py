"""Click job and click-log metrics.

Access-log lines are parsed, given a referer host, a client province and
city from the IP range table, and a normalised wall-clock request time.
Metrics read the widened clicks with redelivered copies removed; copies are
collapsed on the raw topic first, before any enrichment work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..functions.ip import ip_to_number
from ..functions.location import split_location
from ..functions.times import OUTPUT_FORMAT, log_time_to_wallclock, normalize_log_time as log_time_text
from ..functions.urls import url_host
from ..operators import iprange
from ..operators.events import parse_access_log as parse_lines
from ..schemas import CLICK_COLUMNS
from ..sources.tables import read_table, require_table

GOODS_PAGE = r"^/goods/([0-9]+)\.html\z"
SEARCH_PAGE = r"^/search\?(?:[^&#]*&)*?q=([^&#]*)"


def landed_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "access_log")


def parse_access_log(spark: SparkSession, base: str) -> DataFrame:
    """Ten fields of every accepted access-log line (user before host)."""
    parsed = parse_lines(landed_lines(spark, base)).where(F.col("reason").isNull())
    return parsed.select("msgPartition", "msgOffset", "uid", "ip", "requestTime", "requestMethod",
                         "requestUrl", "requestProtocol", "requestStatus", "requestBodyBytes",
                         "referer", "userAgent")


def normalize_log_time(spark: SparkSession, base: str) -> DataFrame:
    parsed = parse_access_log(spark, base)
    return parsed.select("msgPartition", "msgOffset", "requestTime",
                         log_time_text(F.col("requestTime")).alias("requestDataTime"))


def extract_referer_domain(spark: SparkSession, base: str) -> DataFrame:
    parsed = parse_access_log(spark, base)
    return parsed.select("msgPartition", "msgOffset", "referer", url_host(F.col("referer")).alias("refererDomain"))


def timed_clicks(parsed: DataFrame) -> DataFrame:
    """Add refererDomain, requestDataTime and the event time to parsed lines; a time that does not parse rejects a line."""
    fields = ["msgPartition", "msgOffset", "msgTime", "line", "reason", *CLICK_COLUMNS[:10]]
    # As a generated row the time is read once, however often it is used.
    timed = parsed.select(*fields, F.explode(F.array(log_time_to_wallclock(F.col("requestTime")))).alias("eventTime"))
    reason = F.coalesce(F.col("reason"), F.when(F.col("eventTime").isNull(), F.lit("unparsable request time")))
    return timed.select(
        *[reason.alias(name) if name == "reason" else name for name in fields],
        url_host(F.col("referer")).alias("refererDomain"),
        F.date_format("eventTime", OUTPUT_FORMAT).alias("requestDataTime"), "eventTime")


def locate_clicks(clicks: DataFrame, prepared: DataFrame) -> DataFrame:
    """Add the client's province and city from the prepared IP ranges."""
    located = iprange.geolocate(clicks, ip_to_number(F.col("ip")), prepared, "loc",
                                lambda country: dict(zip(("province", "city"), split_location(country, "市"))))
    return located.select(*clicks.columns, F.col("loc_province").alias("province"), F.col("loc_city").alias("city"))


def widen_clicks(parsed: DataFrame, prepared: DataFrame) -> DataFrame:
    """Parsed lines with referer host, times, province and city."""
    return locate_clicks(timed_clicks(parsed), prepared)


def accepted_clicks(spark: SparkSession, base: str, dedupe: bool = False) -> DataFrame:
    """Accepted clicks without location. Copies go after parsing, so only the columns in use are shuffled."""
    clicks = timed_clicks(parse_lines(landed_lines(spark, base))).where(F.col("reason").isNull())
    return clicks.dropDuplicates(["msgPartition", "msgOffset"]) if dedupe else clicks


def located_clicks(spark: SparkSession, base: str, dedupe: bool = False) -> DataFrame:
    prepared = iprange.prepare_ranges(require_table(spark, base, "ip_ranges"))
    return locate_clicks(accepted_clicks(spark, base, dedupe), prepared)


def click_log_wide(spark: SparkSession, base: str) -> DataFrame:
    """One 14-column click row per accepted line, copies included."""
    return located_clicks(spark, base).select(*CLICK_COLUMNS)


def click_rejects(spark: SparkSession, base: str) -> DataFrame:
    rows = timed_clicks(parse_lines(landed_lines(spark, base))).where(F.col("reason").isNotNull())
    return rows.select(F.lit("access_log").alias("topic"), "msgPartition", "msgOffset",
                       F.col("line").alias("payload"), "reason")


def click_pv_uv_hourly(spark: SparkSession, base: str) -> DataFrame:
    clicks = accepted_clicks(spark, base, dedupe=True)
    return (clicks.groupBy(F.substring("requestDataTime", 1, 13).alias("hour"))
            .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("ip").alias("uv")))


def click_province_counts(spark: SparkSession, base: str) -> DataFrame:
    clicks = located_clicks(spark, base, dedupe=True)
    return (clicks.groupBy("province", "city")
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("ip").alias("ips")))


def top_referer_domains(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    clicks = accepted_clicks(spark, base, dedupe=True)
    counts = (clicks.where(F.col("refererDomain").isNotNull())
              .groupBy(F.lower("refererDomain").alias("domain")).agg(F.count(F.lit(1)).alias("clicks")))
    order = [F.col("clicks").desc(), F.col("domain").asc()]
    ranked = counts.orderBy(*order).limit(top)
    return ranked.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "domain", "clicks")


def http_status_hourly(spark: SparkSession, base: str) -> DataFrame:
    clicks = accepted_clicks(spark, base, dedupe=True)
    per = (clicks.groupBy(F.substring("requestDataTime", 1, 13).alias("hour"), "requestStatus")
           .agg(F.count(F.lit(1)).alias("responses")))
    hourly = F.sum("responses").over(Window.partitionBy("hour"))  # a row per status, so an hour is small
    return per.select("hour", "requestStatus", "responses", (F.col("responses") / hourly).alias("share"))


def heavy_ip_hitters(spark: SparkSession, base: str, threshold: float = 0.01) -> DataFrame:
    clicks = accepted_clicks(spark, base, dedupe=True).withColumn("day", F.substring("requestDataTime", 1, 10))
    hits = clicks.groupBy("day", "ip").agg(F.count(F.lit(1)).alias("hits"))
    daily = hits.groupBy("day").agg(F.sum("hits").alias("_total"))
    return (hits.join(daily, "day").where(F.col("hits") >= F.col("_total") * threshold)
            .select("day", "ip", "hits", (F.col("hits") / F.col("_total")).alias("share")))


def click_uv_daily_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ip texts per day (copies cannot change a distinct count)."""
    clicks = accepted_clicks(spark, base)
    return (clicks.groupBy(F.substring("requestDataTime", 1, 10).alias("day"))
            .agg(F.approx_count_distinct("ip", rsd).cast("double").alias("uvApprox")))


def goods_page_views(clicks: DataFrame) -> DataFrame:
    """Clicks on ``/goods/N.html`` pages with N as goodsId (query string not part of the path)."""
    path = F.regexp_extract(F.col("requestUrl"), r"^([^?#]*)", 1)
    return (clicks.where(path.rlike(GOODS_PAGE))
            .select(F.regexp_extract(path, GOODS_PAGE, 1).alias("goodsId")))


def goods_view_heavy_hitters_approx(spark: SparkSession, base: str, support: float = 0.02) -> DataFrame:
    """Products with at least ``support`` of goods-page views, with their view counts.

    Counts are exact per-product aggregates (partial aggregation map-side
    makes a hot product cheap), so they lie within any error bound.
    """
    views = goods_page_views(accepted_clicks(spark, base, dedupe=True))
    counts = views.groupBy("goodsId").agg(F.count(F.lit(1)).alias("views"))
    # One-row total, joined on a constant key as a broadcast hash join.
    total = counts.agg(F.sum("views").alias("_total")).withColumn("_k", F.lit(1))
    return (counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
            .where(F.col("views") >= F.col("_total") * support)
            .select("goodsId", F.col("views").cast("double").alias("estViews")))


def with_sessions(clicks: DataFrame, gap_minutes: int = 30, bucket_hours: int = 1) -> DataFrame:
    """Number each client ip's sessions (``_session``): a gap of more than ``gap_minutes`` starts a new one.

    A crawler ip can hold a large share of all clicks, so sessions are first
    cut inside (ip, hour) buckets, which spreads one ip over many tasks;
    the per-bucket pieces (a few per ip and hour) are then chained into whole
    sessions with a window over pieces only. ``clicks`` have ``ip`` and the
    event time ``t``.
    """
    gap = gap_minutes * 60
    clicks = (clicks.withColumn("_sec", F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', t)"))
              .withColumn("_bucket", F.floor(F.col("_sec") / (bucket_hours * 3600))))
    local = Window.partitionBy("ip", "_bucket").orderBy("_sec")
    clicks = clicks.withColumn("_new", F.coalesce((F.col("_sec") - F.lag("_sec").over(local)) > gap, F.lit(True)))
    clicks = clicks.withColumn("_piece", F.sum(F.col("_new").cast("int")).over(
        local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    pieces = clicks.groupBy("ip", "_bucket", "_piece").agg(F.min("_sec").alias("_start"), F.max("_sec").alias("_end"))
    chain = Window.partitionBy("ip").orderBy("_start", "_bucket", "_piece")
    pieces = pieces.withColumn("_opens", F.coalesce(
        (F.col("_start") - F.max("_end").over(chain.rowsBetween(Window.unboundedPreceding, -1))) > gap, F.lit(True)))
    pieces = pieces.withColumn("_session", F.sum(F.col("_opens").cast("int")).over(
        chain.rowsBetween(Window.unboundedPreceding, Window.currentRow))).select("ip", "_bucket", "_piece", "_session")
    return clicks.join(pieces, ["ip", "_bucket", "_piece"])


def click_sessions(spark: SparkSession, base: str, gap_minutes: int = 30, bucket_hours: int = 1) -> DataFrame:
    """Start, end, clicks and distinct pages of every session.

    Distinct pages are counted from (ip, session, url) groups, which spread a hot session.
    """
    clicks = accepted_clicks(spark, base, dedupe=True).select("ip", "requestUrl", F.col("eventTime").alias("t"))
    return (with_sessions(clicks, gap_minutes, bucket_hours).groupBy("ip", "_session")
            .agg(F.min("t").cast("timestamp").alias("sessionStart"), F.max("t").cast("timestamp").alias("sessionEnd"),
                 F.count(F.lit(1)).alias("clicks"), F.count_distinct("requestUrl").alias("pages"))
            .drop("_session"))


def conversion_by_source(clicks: DataFrame, goal_path: str = "/order/confirm") -> DataFrame:
    """Sessions per referer host of their first click, and how many of them reach ``goal_path``."""
    reached = F.regexp_extract("requestUrl", r"^([^?#]*)", 1) == goal_path
    visits = with_sessions(clicks.select(
        "ip", F.col("eventTime").alias("t"), "msgOffset", "msgPartition", F.lower("refererDomain").alias("source"),
        F.coalesce(reached, F.lit(False)).alias("reached")))
    sessions = visits.groupBy("ip", "_session").agg(
        F.min_by("source", F.struct("t", "msgOffset", "msgPartition")).alias("source"), F.max("reached").alias("reached"))
    return sessions.groupBy("source").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("reached").alias("conversions"),
        (F.count_if("reached") / F.count(F.lit(1))).alias("rate"))


def visit_conversion_by_source(spark: SparkSession, base: str, goal_path: str = "/order/confirm") -> DataFrame:
    return conversion_by_source(accepted_clicks(spark, base, dedupe=True), goal_path)


def search_term(url: Column) -> Column:
    """The term of a ``/search`` URL in lower case: its first parameter q, decoded; null for other URLs and empty terms.

    Escapes that are no UTF-8 text are left as written.
    """
    raw = F.translate(F.regexp_extract(url, SEARCH_PAGE, 1), "+", " ")
    decoded = F.try_url_decode(raw)
    broken = decoded.contains("\ufffd") & ~F.upper(raw).contains("%EF%BF%BD") & ~raw.contains("\ufffd")
    return F.when(url.rlike(SEARCH_PAGE), F.nullif(F.lower(F.btrim(F.when(~broken, decoded).otherwise(raw))), F.lit("")))


def searches_by_outcome(clicks: DataFrame) -> DataFrame:
    """``term, searches, viewed, carted``: how many searches led to a product page or to the cart.

    A search lasts from its first click to the next other term or the end of
    the session, so turning pages starts no new one. Only clicks that matter
    are put in order; a crawler's session is mostly other pages.
    """
    path = F.regexp_extract("requestUrl", r"^([^?#]*)", 1)
    visits = with_sessions(clicks.select("ip", F.col("eventTime").alias("t"), "msgOffset", "msgPartition", "requestUrl")).select(
        "ip", "_session", "t", "msgOffset", "msgPartition", search_term(F.col("requestUrl")).alias("term"),
        path.rlike(GOODS_PAGE).alias("viewed"), (path == "/cart/add").alias("carted"))
    order = Window.partitionBy("ip", "_session").orderBy("t", "msgOffset", "msgPartition")
    before = F.last("term", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    steps = visits.where("term is not null or viewed or carted").withColumn(
        "_new", F.col("term").isNotNull() & ~F.col("term").eqNullSafe(before))
    searches = (steps.withColumn("_search", F.count_if("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                .where("_search > 0").groupBy("ip", "_session", "_search")
                .agg(F.max("term").alias("term"), F.max("viewed").alias("viewed"), F.max("carted").alias("carted")))
    return searches.groupBy("term").agg(F.count("*").alias("searches"), F.count_if("viewed").alias("viewed"),
                                        F.count_if("carted").alias("carted"))


def search_term_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return searches_by_outcome(accepted_clicks(spark, base, dedupe=True))
