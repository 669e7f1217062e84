"""What each text filter removes, alone and in every order: which filters overlap, and what good text they cost.

Four filters look at one text. The fifth removes copies, and finding them would
send every text to its copies. So each partition first counts its texts in a
Bloom sketch, and the merged sketch clears all texts that are certainly
unique. Only possible repeats are shuffled to find the smallest id of each
text. A document's failures make a mask of five bits; counts per mask are all
that any order of the filters needs.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType

from .batches import columns_and, slices, text_bytes
from .corpus import read_corpus, whole_text

FILTERS = "ABCDE"  # few words, repeated words, capitals, signs, copies; bit i of a mask is filter i
COPY = FILTERS.index("E")
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 50, 65, 5

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_FOLLOWING_BYTES = bytes(range(0x80, 0xC0))  # bytes of a character after its first
_SIGNS = re.compile(rb"[#$%&*|]")

# The sketch: blocks of 2**15 counters; a text counts in three places of one block.
BLOCK_BITS = 15
COUNTERS_PER_TEXT = 16
MOST_BLOCKS_BITS = 15  # 128 MB of bits when merged, room for 67 million texts at full sharpness
FLUSH = 2_000_000


def text_mask(text: bytes) -> int:
    """The filters that a text fails by itself, as bits."""
    words = text.split()  # bytes split at ASCII white space alone
    characters = len(text.translate(None, _FOLLOWING_BYTES))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return ((len(words) < MIN_WORDS) | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITAL_PERCENT * characters) << 2 | (_SIGNS.search(text) is not None) << 3)


def partition_sketches(prints: DataFrame, block_bits: int) -> DataFrame:
    """Counting Bloom sketches of column ``print``, one per partition (or more, for a large one).

    A row holds one block's counters in use: their places, and whether each counted more than once.
    """
    def sketch(prints: np.ndarray) -> pa.RecordBatch:
        blocks = (prints >> np.uint64(64 - block_bits)) << np.uint64(BLOCK_BITS)
        low = np.uint64((1 << BLOCK_BITS) - 1)
        places = np.concatenate([blocks | ((prints >> np.uint64(shift)) & low) for shift in (0, BLOCK_BITS, 2 * BLOCK_BITS)])
        counters, counts = np.unique(places, return_counts=True)
        block = (counters >> np.uint64(BLOCK_BITS)).astype(np.int32)
        starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        ends = np.r_[starts[1:], len(block)]
        at, more = (counters & low).astype("<u2"), (counts > 1).astype(np.uint8)
        return pa.RecordBatch.from_arrays(
            [pa.array(block[starts]), pa.array([at[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary()),
             pa.array([more[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary())], names=["block", "places", "more"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
            if sum(map(len, held)) >= FLUSH:
                yield sketch(np.concatenate(held))
                held.clear()
        if sum(map(len, held)):
            yield sketch(np.concatenate(held))

    return prints.select("print").mapInArrow(run, "block int, places binary, more binary")


def merged_sketch(sketches: DataFrame) -> DataFrame:
    """``block, bits``: a bit is set where the counters of all partitions add up to more than one."""
    def merge(table: pa.Table) -> pa.Table:
        counters = np.zeros(1 << BLOCK_BITS, np.uint8)
        for places, more in zip(table.column("places").to_pylist(), table.column("more").to_pylist()):
            at = np.frombuffer(places, "<u2")  # distinct places
            counters[at] = np.minimum(counters[at] + 1 + np.frombuffer(more, np.uint8), 2)
        bits = np.packbits(counters > 1, bitorder="little").view("<i8")
        return pa.table({"block": table.column("block")[:1], "bits": pa.array([bits], pa.list_(pa.int64()))})

    return sketches.groupBy("block").applyInArrow(merge, "block int, bits array<long>")


def possible_repeats(rows: DataFrame) -> DataFrame:
    """``rows`` with a flag ``maybe``: false where no other row can have the same ``print``.

    The sketch grows with the table up to ``MOST_BLOCKS_BITS``; every task
    gets a copy. Beyond that it clears fewer rows, and never a repeated one.
    """
    blocks_needed = rows.count() * COUNTERS_PER_TEXT >> BLOCK_BITS
    block_bits = min(max(blocks_needed.bit_length(), 1), MOST_BLOCKS_BITS)
    sketch = merged_sketch(partition_sketches(rows, block_bits))

    def repeated(shift: int) -> Column:
        place = F.shiftright("print", shift).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).cast("int")
        return F.getbit(F.get("bits", F.shiftright(place, 6)), place.bitwiseAND(F.lit(63))) == 1

    block = F.shiftrightunsigned("print", 64 - block_bits).cast("int")
    tested = rows.withColumn("_block", block).join(F.broadcast(sketch), F.col("_block") == F.col("block"), "left")
    maybe = repeated(0) & repeated(BLOCK_BITS) & repeated(2 * BLOCK_BITS)
    return tested.select(*rows.columns, F.coalesce(maybe, F.lit(False)).alias("maybe"))


def text_failures(rows: DataFrame) -> DataFrame:
    """``rows`` with the text in column ``text`` replaced by its ``mask`` of filters A to D."""
    kept = [name for name in rows.columns if name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                masks = pa.array(map(text_mask, text_bytes(part.column("text"))), pa.int32())
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), masks], names=[*kept, "mask"])

    return rows.mapInArrow(run, columns_and(rows.select(*kept), "mask", IntegerType()))


def failure_masks(docs: DataFrame, part_column: str = "source") -> DataFrame:
    """``doc_id, part, mask`` for every row of ``docs``: the filters that it fails, as bits.

    A text is a copy when a row with a smaller ``doc_id`` has the same one;
    equal rows with the smallest id of a text are all originals, and so are
    rows without an id.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(part_column, F.lit("")).alias("part"),
                       whole_text().alias("text"))
    tested = possible_repeats(rows.withColumn("print", F.xxhash64("text"))).withColumn("sha", F.sha2("text", 256))
    originals = (tested.where("maybe").groupBy("text").agg(F.min("doc_id").alias("_first"))
                 .select("_first", F.sha2("text", 256).alias("_sha"), F.lit(True).alias("_original")))
    alone = text_failures(tested.drop("print"))
    copy = F.col("maybe") & F.col("doc_id").isNotNull() & F.col("_original").isNull()
    return (alone.join(originals, (F.col("doc_id") == F.col("_first")) & (F.col("sha") == F.col("_sha")), "left")
            .select("doc_id", "part", F.col("mask").bitwiseOR(F.when(copy, 1 << COPY).otherwise(0)).alias("mask")))


def _steps() -> str:
    """Every step of every order as JSON: its filter, and the sets of that one, of those before it, and of both."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, own in enumerate(order):
            steps.append({"filter_order": "".join(FILTERS[i] for i in order), "step": step + 1, "filter": own,
                          "own": 1 << own, "before": before, "both": before | 1 << own})
            before |= 1 << own
    return json.dumps(steps)


def interactions(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ``part``, order of the filters and step: what stays, what goes, and what other filters would have caught.

    ``masks`` has ``doc_id, part, mask``; ``labels`` has ``doc_id, quality,
    toxic``. A document is good or toxic if any label of its id says so.
    Only counts per part and mask are added up, 32 for each part.
    """
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("_labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = (masks.join(marks, F.col("doc_id") == F.col("_labelled"), "left").groupBy("part", "mask")
              .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                   F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))

    def passing(count: str) -> Column:
        """For each set of filters, how many documents fail none of them."""
        return F.array(*[F.sum(F.when(F.col("mask").bitwiseAND(F.lit(s)) == 0, F.col(count)).otherwise(0))
                         for s in range(1 << len(FILTERS))])

    # Over all orders, each filter that a document fails comes first equally often.
    turns = F.lit(factorial(len(FILTERS))) / F.bit_count("mask")
    failing = [F.col("mask").bitwiseAND(F.lit(1 << i)) != 0 for i in range(len(FILTERS))]
    parts = counts.groupBy("part").agg(
        *[passing(c).alias(c) for c in ("n", "good", "toxic")],
        F.array(*[F.sum(F.when(F.col("mask") == 1 << i, F.col("n")).otherwise(0)) for i in range(len(FILTERS))]).alias("only"),
        F.array(*[F.sum(F.when(fails, F.col("n") * turns).otherwise(0)).cast("long") for fails in failing]).alias("shares"))
    steps = F.from_json(F.lit(_steps()), "array<struct<filter_order string, step int, filter int, own int, before int, both int>>")
    rows = parts.select("*", F.inline(steps))

    def removed(count: str) -> Column:
        return F.get(count, "before") - F.get(count, "both")

    return rows.select(
        "part", "filter_order", "step", F.get("n", "both").alias("kept"), removed("n").alias("removed"),
        (F.get("n", F.lit(0)) - F.get("n", "own") - removed("n")).alias("redundant"), F.get("only", "filter").alias("unique_fails"),
        removed("good").alias("good_lost"), removed("toxic").alias("toxic_lost"), F.get("shares", "filter").alias("shapley"))


def audit(docs: DataFrame, labels: DataFrame, part_column: str = "source") -> DataFrame:
    """Interactions of the five filters over ``docs``, for each value of ``part_column`` (null counts as empty).

    A null text counts as empty. Repeated rows count each. An empty table
    gives an empty result, and other columns are ignored.
    """
    return interactions(failure_masks(docs, part_column), labels)


def documents_filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """The audit of the whole ``documents`` table by source."""
    return audit(read_corpus(spark, base), read_corpus(spark, base, "labels"))
