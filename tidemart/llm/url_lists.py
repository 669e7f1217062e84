"""Judge captured URLs by the block lists as they stood when each was fetched.

List entries are dated: a domain or page is added on one day and may be
removed on another. Consecutive entries become validity intervals, and an
as-of join looks up each capture among the intervals open at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

MAX_LABELS = 127  # the most labels a domain can have


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without user, port and final dot; null where there is none.

    An IPv6 address keeps its brackets.
    """
    host = F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]+)", 1)
    return F.nullif(F.lower(F.regexp_replace(host, r"\.$", "")), F.lit(""))


def page_of(url: Column) -> Column:
    """Host and path, without query, fragment and final slash."""
    path = F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#]*)", 1)
    return F.concat(host_of(url), F.regexp_replace(path, "/+$", ""))


def entry_key(entry: Column) -> Column:
    """A list entry with its host in lower case; paths keep their case, as in ``page_of``."""
    host = F.substring_index(entry, "/", 1)
    return F.concat(F.lower(host), F.substring(entry, F.length(host) + 1, F.length(entry)))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list, entry, valid_from, valid_to`` from dated entries (``list, entry, listed_at, action``).

    An entry holds from an ``add`` until the next event of the same list and
    entry, for ever if there is none (``valid_to`` null). At equal times a
    removal comes last and wins. Repeated events and events without entry or
    time have no effect.
    """
    events = entries.where("entry is not null and listed_at is not null").select(
        "list", entry_key(F.col("entry")).alias("entry"), "listed_at", "action").distinct()
    order = Window.partitionBy("list", "entry").orderBy("listed_at", "action")
    return (events.withColumn("valid_to", F.lead("listed_at").over(order))
            .where("action = 'add' and (valid_to is null or valid_to > listed_at)")
            .select("list", "entry", F.col("listed_at").alias("valid_from"), "valid_to"))


def lookup_keys(url: Column) -> Column:
    """What may be listed for a URL: its page, its host and every parent domain with a dot.

    A host of any length has all parents that can be domains, which end where it ends.
    """
    host = host_of(url)
    labels = F.split(host, r"\.")
    last = F.size(labels) - 1  # the last label alone is not listed
    parents = F.transform(F.filter(F.sequence(F.greatest(F.lit(1), last + 2 - MAX_LABELS), F.greatest(F.lit(1), last)), lambda i: i <= last),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    above = F.when(host.startswith("["), F.array().cast("array<string>")).otherwise(parents)
    return F.when(host.isNotNull(), F.array_distinct(F.concat(F.array(host, page_of(url)), above)))


def judge_captures(captures: DataFrame, entries: DataFrame, id_column: str = "page_id", url_column: str = "url",
                   time_column: str = "fetched_at") -> DataFrame:
    """One row per capture: ``page_id, url, fetched_at, blocked, lists, matched``.

    ``lists`` are the lists that held an entry for the URL at fetch time and
    ``matched`` the longest such entry. A capture without a readable host or
    without a time matches nothing. Repeated captures repeat in the result,
    and an empty table gives an empty one.

    Entries are joined to each URL and time once, however many captures share
    them. Where a host holds much of the table, adaptive execution splits its
    rows; the intervals of one entry never overlap, so a capture meets at
    most one per list.
    """
    rows = captures.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"),
                           F.col(time_column).alias("fetched_at"))
    keyed = rows.select("url", "fetched_at").distinct().select(
        "url", "fetched_at", F.explode(lookup_keys(F.col("url"))).alias("entry"))
    open_then = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = (keyed.join(validity_intervals(entries), "entry").where(open_then)
            .groupBy("url", "fetched_at").agg(F.sort_array(F.collect_set("list")).alias("lists"),
                                              F.max_by("entry", F.struct(F.length("entry"), "entry")).alias("matched")))
    return rows.join(hits, ["url", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", F.col("lists").isNotNull().alias("blocked"),
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"), "matched")
