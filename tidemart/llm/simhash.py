"""Near-duplicate texts by SimHash and the general pigeonhole principle.

Fingerprints within a bit distance ``t`` are found without comparing all
pairs. The 64 bits are cut into parts that hold correlated bits together, and
each part gets its own threshold. When the thresholds plus one add up to
``t + 1``, two fingerprints within ``t`` must agree within the threshold in at
least one part. Dynamic programming gives the thresholds the least expected
number of candidates; a part may be left out with threshold -1.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.components import connected_components
from .corpus import read_corpus, saved

BITS = 64
CHUNK = 1_000_000  # shingles whose bits are counted at a time
CROWD = 32  # fingerprints in one bucket above which they meet through their neighbours, not pair by pair


def simhash(text: str, words_per_shingle: int = 3) -> int:
    """The 64-bit SimHash of a text: each bit is the majority over its shingles' XXH64 (seed 42).

    Only A-Z are lower-cased and only ASCII white space separates words. A
    shorter text is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    hashes = (xxhash.xxh64_intdigest(s, 42) for s in shingles)
    total, ones = len(words) - size + 1, np.zeros(BITS, np.int64)
    for start in range(0, total, CHUNK):
        part = np.fromiter(islice(hashes, CHUNK), ">u8", min(CHUNK, total - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 words_per_shingle: int = 3) -> DataFrame:
    """``doc_id, print`` for every row; ``print`` holds the 64 bits as a signed integer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t.as_py() or "", words_per_shingle) for t in batch.column(1)),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "print"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, print long")


def bit_statistics(prints: DataFrame) -> np.ndarray:
    """How often each pair of bits is set together, over all rows of column ``print``.

    Row and column 64 stand for a bit that is always set. The result has 65 x
    65 counts whatever the number of rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(">i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1]
            bits = np.hstack([bits, np.ones((len(bits), 1), np.uint8)]).astype(np.float64)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                         names=["cell", "n"])

    cells = prints.select("print").mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n"))
    total = np.zeros((BITS + 1) ** 2)
    for cell, n in cells.collect():
        total[cell] = n
    return total.reshape(BITS + 1, BITS + 1)


def correlated_parts(together: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into parts of about equal size that hold correlated bits together."""
    rows = max(together[BITS, BITS], 1.0)
    mean = together[BITS, :BITS] / rows
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    tied = np.abs((together[:BITS, :BITS] / rows - np.outer(mean, mean)) / np.outer(spread, spread))
    free, found = set(range(BITS)), []
    for left in range(parts, 0, -1):
        part = [max(free, key=lambda b: (tied[b, sorted(free)].sum(), -b))]
        free.remove(part[0])
        while len(part) < (len(free) + len(part)) // left:
            part.append(max(free, key=lambda b: (tied[b, part].sum(), -b)))
            free.remove(part[-1])
        found.append(sorted(part))
    return found


def expected_work(together: np.ndarray, part: list[int], threshold: int) -> float:
    """Rows to look up plus candidates to verify when ``part`` is searched within ``threshold``."""
    if threshold < 0:
        return 0.0
    rows = together[BITS, BITS]
    mean = together[BITS, part] / max(rows, 1.0)
    distance = np.array([1.0])  # chance of each bit distance between two fingerprints in this part
    for p in mean:
        distance = np.convolve(distance, [p * p + (1 - p) ** 2, 2 * p * (1 - p)])
    lookups = sum(comb(len(part), k) for k in range(threshold + 1))
    return float(rows * lookups + rows * rows * distance[: threshold + 1].sum() / 2)


def allot_thresholds(together: np.ndarray, max_distance: int) -> list[tuple[list[int], int]]:
    """The parts to search with their thresholds, at the least expected work."""
    best = None
    for count in range(2, max_distance + 3):
        parts = correlated_parts(together, count)
        # plans[s]: the cheapest thresholds so far whose values plus one add up to s
        plans = {0: (0.0, ())}
        for part in parts:
            step: dict[int, tuple[float, tuple]] = {}
            for used, (work, chosen) in plans.items():
                for threshold in range(-1, max_distance - used + 1):
                    total = work + expected_work(together, part, threshold)
                    at = used + threshold + 1
                    if at not in step or total < step[at][0]:
                        step[at] = (total, (*chosen, threshold))
            plans = step
        work, chosen = plans[max_distance + 1]
        if best is None or work < best[0]:
            best = (work, [(p, t) for p, t in zip(parts, chosen) if t >= 0])
    return best[1]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _flips(bits: list[int], most: int) -> list[int]:
    """All masks that flip at most ``most`` of the given bits."""
    return [_signed(sum(1 << b for b in chosen)) for k in range(most + 1) for chosen in combinations(bits, k)]


def _masks(values: list[int]):
    return F.array(*[F.lit(v).cast("long") for v in values])


def near_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_distance`` bits of each other.

    ``prints`` holds distinct fingerprints (``print``) with a node id
    (``node``). Every pair within the distance is linked, directly or over
    others within the distance. Buckets of at most ``CROWD`` fingerprints are
    compared pair by pair. Members of fuller buckets emit the fingerprints
    near them instead: two are within the distance exactly if they share one
    halfway, so a crowd costs rows in proportion to its size.
    """
    plan = allot_thresholds(bit_statistics(prints), max_distance)
    homes = F.array(*[F.struct(F.lit(i).alias("part"),
                               F.col("print").bitwiseAND(F.lit(_signed(sum(1 << b for b in part)))).alias("key"))
                      for i, (part, _) in enumerate(plan)])
    entries = saved(prints.select("node", "print", F.explode(homes).alias("home"))
                    .select("node", "print", "home.*"))
    crowds = entries.groupBy("part", "key").count().where(F.col("count") > CROWD).select("part", "key")
    quiet = entries.join(crowds, ["part", "key"], "left_anti")
    probes = None
    for i, (part, threshold) in enumerate(plan):
        own = quiet.where(F.col("part") == i).select(
            F.col("node").alias("b"), F.col("print").alias("other"), "part",
            F.explode(F.transform(_masks(_flips(part, threshold)),
                                  lambda m: F.col("key").bitwiseXOR(m))).alias("key"))
        probes = own if probes is None else probes.unionByName(own)
    differing = F.bit_count(F.col("print").bitwiseXOR(F.col("other")))
    pairs = (quiet.join(probes, ["part", "key"]).where((F.col("node") != F.col("b")) & (differing <= max_distance))
             .select(F.col("node").alias("a"), "b"))

    # A fuller bucket also has to meet the buckets that its own threshold reaches.
    reach = None
    for i, (part, threshold) in enumerate(plan):
        near = crowds.where(F.col("part") == i).select(
            "part", F.col("key").alias("crowd"),
            F.explode(F.transform(_masks(_flips(part, threshold)), lambda m: F.col("key").bitwiseXOR(m))).alias("key"))
        reach = near if reach is None else reach.unionByName(near)
    met = entries.join(reach, ["part", "key"])
    # Only bits that vary within a crowd can differ between two of its members.
    varying = met.groupBy("part", "crowd").agg(
        F.bit_or("print").bitwiseXOR(F.bit_and("print")).alias("varying"))
    members = (met.join(varying, ["part", "crowd"]).groupBy("node", "print")
               .agg(F.bit_or("varying").alias("varying")))
    bits = list(range(BITS))
    # An odd distance has no exact middle: one side then steps one bit further than the other.
    sides = [members.select("node", F.lit(side).alias("side"),
                            F.explode(F.transform(
                                F.filter(_masks(_flips(bits, steps)), lambda m: m.bitwiseAND(F.col("varying")) == m),
                                lambda m: F.col("print").bitwiseXOR(m))).alias("halfway"))
             for side, steps in enumerate((max_distance // 2, max_distance - max_distance // 2))]
    if max_distance % 2 == 0:
        meets = sides[0]
        least = meets.groupBy("halfway").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
        crowded = meets.join(least, "halfway").select("a", F.col("node").alias("b"))
    else:
        meets = sides[0].unionByName(sides[1])
        least = meets.groupBy("halfway").agg(F.min(F.when(F.col("side") == 0, F.col("node"))).alias("first"),
                                             F.min(F.when(F.col("side") == 1, F.col("node"))).alias("second"))
        crowded = (meets.join(least, "halfway")
                   .select(F.when(F.col("side") == 0, F.col("second")).otherwise(F.col("first")).alias("a"),
                           F.col("node").alias("b")).where("a is not null"))
    return pairs.unionByName(crowded.where("a != b")).distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words_per_shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per input row: ``doc_id, fingerprint, component_id``.

    Rows belong to one component when a chain of fingerprints, each within
    ``max_distance`` bits of the next, connects them; ``component_id`` is the
    smallest id in it. Texts without words, nulls included, have fingerprint
    0 and link like any other. Rows without an id take part with a null id:
    they get a component only if a row with an id has their fingerprint.
    Repeated rows repeat in the result. An id that repeats with different texts
    links nothing; several components can then have it as their smallest id.
    An empty table gives an empty result.

    Equal fingerprints are merged before the search, so copies cost nothing
    there, however many they are.
    """
    marked = saved(fingerprints(docs, id_column, text_column, words_per_shingle))
    # Each fingerprint is a node of its own, since ids may repeat.
    nodes = saved(marked.groupBy("print").agg(F.min("doc_id").alias("least")).where("least is not null")
                  .withColumn("node", F.col("print")))
    roots = connected_components(near_links(nodes, max_distance))
    placed = nodes.join(roots, "node", "left").select("print", "least", F.coalesce("low", "node").alias("root"))
    group = (placed.join(placed.groupBy("root").agg(F.min("least").alias("component_id")), "root")
             .select("print", "component_id"))
    return marked.join(group, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  words_per_shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` whose id names their group of near-duplicates, and those without an id.

    Where an id repeats with different texts, each text is judged by its own group.
    """
    judged = near_duplicates(docs, id_column, text_column, words_per_shingle, max_distance).select(
        "doc_id", "fingerprint", (F.col("doc_id") != F.col("component_id")).alias("gone"))
    gone, kept = judged.where("gone").drop("gone").distinct(), judged.where("not gone").select("doc_id")
    if gone.join(kept, "doc_id", "left_semi").isEmpty():
        return docs.join(gone.select(F.col("doc_id").alias(id_column)).distinct(), id_column, "left_anti").select(*docs.columns)
    # Some ids have rows of both kinds, which only the fingerprint tells apart.
    print_of = F.udf(lambda text: f"{simhash(text or '', words_per_shingle):016x}")
    return (docs.select(F.struct(*docs.columns).alias("row"), F.col(id_column).alias("doc_id"),
                        print_of(text_column).alias("fingerprint"))
            .join(gone, ["doc_id", "fingerprint"], "left_anti").select("row.*"))


def documents_near_dedup(spark: SparkSession, base: str) -> DataFrame:
    """SimHash groups over the whole ``documents`` table: three-word shingles, two bits."""
    return near_duplicates(read_corpus(spark, base))
