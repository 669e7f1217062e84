"""Remove passages that also stand earlier in the corpus, byte by byte.

A byte goes when a ``window`` of 100 bytes that covers it also starts earlier:
in a document with a smaller id, or further up in the same one.

1. Anchors. The smallest hash among the 32-byte strings inside a window is its
   anchor, so equal windows have equal anchors. Runs of windows with a common
   anchor form one context. Only contexts whose anchor occurs elsewhere can
   hold a repeated window.
2. Equal contexts are merged: all but the first are repeated as a whole.
3. Different contexts with a common anchor are cut into strings that also
   agree on 34 more bytes. A generalised suffix array with common prefixes is
   built over them column by column (``suffix_index``); windows that share a
   prefix of 100 bytes are equal, and all but the first are repeated.
4. Each document loses the bytes that its repeated windows cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from .corpus import read_corpus, saved, whole_text
from .suffix_index import later_windows

WINDOW = 100
ANCHOR = 32
MORE = (WINDOW - ANCHOR) // 2  # bytes beside the anchor on which strings of one bucket agree
STRETCH = 1 << 20  # window starts handled at a time in a long text; places within it fit the low bits of a hash
FLUSH = 1_000_000  # contexts a task holds before it passes them on
STRINGS = 4000  # per suffix array, on average

_MIX = 0x9E3779B97F4A7C15
_LOW = np.uint64((1 << 21) - 1)


def _string_hashes(text: np.ndarray) -> np.ndarray:
    """Hashes of all ``ANCHOR``-byte strings, by doubling their length."""
    values, width, factor = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(_MIX), 1, _MIX
    while width < ANCHOR:
        values = values[:-width] * np.uint64(factor) + values[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def contexts(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with a common anchor: first start, number of starts, anchor's place, anchor's hash."""
    found = []
    data = np.frombuffer(text, np.uint8)
    for low in range(0, len(text) - WINDOW + 1, STRETCH):
        hashes = _string_hashes(data[low: low + STRETCH + WINDOW - 1])
        least = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)  # of equal hashes, the leftmost
        width, wanted = 1, WINDOW - ANCHOR + 1
        while 2 * width <= wanted:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < wanted:
            least = np.minimum(least[: len(least) - (wanted - width)], least[wanted - width:])
        starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        anchors = (least[starts] & _LOW).astype(np.int64)
        found.append((starts + low, np.diff(np.r_[starts, len(least)]), anchors + low, hashes[anchors]))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)


_PACKED = (("anchor", "<u8"), ("context", "<u8"), ("doc", "<i8"), ("revision", "<i8"), ("at", "<i4"), ("n", "u1"))
_WHOLE, _CHECK = 0, 1  # repeated as a whole; to be compared with others


def _pack(columns: list[np.ndarray]) -> list[bytes]:
    shrink = zstandard.ZstdCompressor(level=1).compress
    return [shrink(np.ascontiguousarray(c.astype(kind)).tobytes()) for c, (_, kind) in zip(columns, _PACKED)]


def _unpack(table: pa.Table) -> list[np.ndarray]:
    grow = zstandard.ZstdDecompressor().decompress
    return [np.concatenate([np.frombuffer(grow(x), kind) for x in table.column(name).to_pylist()])
            for name, kind in _PACKED]


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``doc`` (never null, nulls first), ``revision`` (tells texts under one id apart) and ``text``."""
    text = whole_text(text_column)
    return docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63)).cast("long")).alias("doc"),
                       F.xxhash64(text).alias("revision"), text.alias("text"))


def _anchored(texts: DataFrame, buckets: int) -> DataFrame:
    """All contexts, packed in sorted runs: one row per task's flush and bucket of anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def flush() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*held)]
            held.clear()
            bucket = (columns[0] % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((columns[0], bucket))
            columns, bucket = [c[order] for c in columns], bucket[order]
            edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
            rows = [_pack([c[a:b] for c in columns]) for a, b in zip(edges[:-1], edges[1:])]
            return pa.RecordBatch.from_arrays(
                [pa.array(bucket[edges[:-1]]), *[pa.array(c, pa.binary()) for c in zip(*rows)]],
                names=["bucket", *[name for name, _ in _PACKED]])

        size = 0
        for batch in batches:
            for doc, revision, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                text = value.as_py().encode("utf-8", "surrogatepass")
                start, n, _, anchor = contexts(text)
                if not len(start):
                    continue
                ends = (start + n + WINDOW - 1).tolist()
                whole = np.fromiter((xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(start.tolist(), ends)),
                                    np.uint64, len(start))
                held.append((anchor, whole, np.full(len(start), doc), np.full(len(start), revision), start, n))
                size += len(start)
                if size >= FLUSH:
                    yield flush()
                    size = 0
        if held:
            yield flush()

    return texts.mapInArrow(run, "bucket long, " + ", ".join(f"{name} binary" for name, _ in _PACKED))


def _sort_out(table: pa.Table) -> pa.Table:
    """Within one bucket of anchors: repeats of equal contexts, and first contexts that need comparing."""
    anchor, context, doc, revision, at, n = _unpack(table)
    order = np.lexsort((at, revision, doc, context, anchor))
    anchor, context, doc, revision, at, n = (c[order] for c in (anchor, context, doc, revision, at, n))
    new_anchor = np.r_[True, anchor[1:] != anchor[:-1]]
    first = new_anchor | np.r_[True, context[1:] != context[:-1]]
    same_place = np.r_[False, (doc[1:] == doc[:-1]) & (revision[1:] == revision[:-1]) & (at[1:] == at[:-1])] & ~first
    group = np.cumsum(new_anchor) - 1
    several = np.bincount(group, weights=first)[group] > 1
    check, whole = first & several, ~first & ~same_place
    keep = check | whole
    return pa.table({"doc": doc[keep], "revision": revision[keep], "at": at[keep].astype(np.int64),
                     "n": n[keep].astype(np.int64), "kind": np.where(check, _CHECK, _WHOLE)[keep].astype(np.int32)})


def _strings(found: DataFrame, buckets: int) -> DataFrame:
    """The contexts to compare, cut so that equal windows lie in strings with equal keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for row in batch.to_pylist():
                text = row["text"].encode("utf-8", "surrogatepass")
                for span in row["spans"]:
                    start, n = span["at"], span["n"]
                    _, _, place, _ = contexts(text[start: start + n + WINDOW - 1])
                    anchor, end = start + int(place[0]), start + n
                    # Windows that reach far to the left of the anchor agree there, the others to the right.
                    turn = min(max(anchor - MORE + 1, start), end)
                    for a, b, common in ((start, turn, text[anchor - MORE: anchor + ANCHOR] if turn > start else b""),
                                         (turn, end, text[anchor: anchor + ANCHOR + MORE])):
                        if b > a:
                            key = xxhash.xxh3_64_intdigest(common, int(a == turn))
                            rows.append((key % buckets, key - (1 << 63), row["doc"], row["revision"], a,
                                         text[a: b + WINDOW - 1]))
            columns = list(zip(*rows)) if rows else [()] * 6
            kinds = [pa.int64()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             names=["bucket", "key", "doc", "revision", "at", "string"])

    return found.mapInArrow(run, "bucket long, key long, doc long, revision long, at long, string binary")


def _compare(table: pa.Table) -> pa.Table:
    """Repeated windows within one bucket of strings, as runs of starts."""
    keys = table.column("key").to_numpy()
    _, group, size = np.unique(keys, return_inverse=True, return_counts=True)
    table = table.filter(pa.array(size[group] > 1))
    where = np.stack([table.column(c).to_numpy() for c in ("doc", "revision", "at")], axis=1)
    if len(where):
        owner, offset = later_windows(table.column("string").to_pylist(), WINDOW, where)
        where = where[owner]
        where[:, 2] += offset
        where = np.unique(where, axis=0)
    new = np.r_[True, (where[1:, :2] != where[:-1, :2]).any(axis=1) | (where[1:, 2] != where[:-1, 2] + 1)][: len(where)]
    runs = np.flatnonzero(new)
    return pa.table({"doc": where[runs, 0], "revision": where[runs, 1], "at": where[runs, 2],
                     "n": np.diff(np.r_[runs, len(where)]).astype(np.int64)})


def without_spans(text: bytes, starts: np.ndarray, counts: np.ndarray) -> tuple[bytes, int]:
    """What is left of ``text`` without the given runs of windows, and the number of gaps."""
    if not len(starts):
        return text, 0
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate((starts + counts + WINDOW - 1)[order])
    new = np.r_[True, starts[1:] > ends[:-1]]
    first, last = starts[new].tolist(), ends[np.r_[new[1:], True]].tolist()
    return b"".join(text[a:b] for a, b in zip([0, *last], [*first, len(text)])), len(first)


def remove_repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, n_bytes, n_removed, n_spans, kept`` (the bytes that are left).

    Null texts count as empty, and texts under 100 bytes lose nothing. Null
    ids count as smaller than all others. Rows that repeat an id and its text
    are one document and give equal rows; different texts under one id come
    in a fixed order. An empty table gives an empty result.

    Each task merges its equal contexts before anything moves; contexts travel
    as sorted, compressed runs. The texts are shuffled once, by id.
    """
    spark = docs.sparkSession
    shuffles = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = _texts(docs, id_column, text_column)
    spans = saved(_anchored(texts, 4 * shuffles).groupBy("bucket").applyInArrow(
        _sort_out, "doc long, revision long, at long, n long, kind int"))
    per_text = ["doc", "revision"]
    listed = F.collect_list(F.struct("at", "n")).alias("spans")
    check = spans.where(F.col("kind") == _CHECK)
    buckets = max(shuffles, 2 * check.count() // STRINGS)
    compared = (_strings(texts.join(check.groupBy(*per_text).agg(listed), per_text), buckets)
                .groupBy("bucket").applyInArrow(_compare, "doc long, revision long, at long, n long"))
    every = spans.where(F.col("kind") == _WHOLE).drop("kind").unionByName(compared).groupBy(*per_text).agg(listed)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, value, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                text, found = value.as_py().encode("utf-8", "surrogatepass"), found.as_py() or []
                kept, gaps = without_spans(text, np.array([s["at"] for s in found], np.int64),
                                           np.array([s["n"] for s in found], np.int64))
                rows.append((doc, len(text), len(text) - len(kept), gaps, kept))
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(every, per_text, "left").select("doc", "text", "spans")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumn("doc_id", F.expr(f"nullif(doc_id, cast({-(1 << 63)} as bigint))")))


def documents_repeated_spans(spark: SparkSession, base: str) -> DataFrame:
    """What the whole ``documents`` table loses to repeated passages, with a digest of what is left."""
    return remove_repeated_spans(read_corpus(spark, base)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
