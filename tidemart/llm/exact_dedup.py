"""Exact duplicates found with mergeable counting quotient filters.

A text's 64-bit fingerprint is cut into a quotient (its top bits, the slot
group) and a remainder. Every partition builds its own filter: per quotient,
the sorted remainders with their counts. Filters merge without loss by
merging the sorted remainders of equal quotients. Fingerprints counted more
than once send their texts to a comparison of all bytes, so a collision of
fingerprints can't join two different texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .corpus import read_corpus, whole_text

# The repeated fingerprints are looked up in a bit table of 2**SLOT_BITS words of 64 bits: 2 MB, whatever the corpus.
SLOT_BITS = 18
FLUSH = 4_000_000


def _encode(prints: np.ndarray, counts: np.ndarray, quotient_bits: int) -> pa.RecordBatch:
    """Filter rows of sorted distinct fingerprints: one per quotient in use."""
    shift = np.uint64(64 - quotient_bits)
    quotients = (prints >> shift).astype(np.int32)
    starts = np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1]]) if len(prints) else np.empty(0, int)
    ends = np.r_[starts[1:], len(prints)].astype(int)
    remainders = prints & np.uint64((1 << (64 - quotient_bits)) - 1)
    return pa.RecordBatch.from_arrays(
        [pa.array(quotients[starts], pa.int32()),
         pa.array([remainders[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary()),
         pa.array([counts[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary())],
        names=["quotient", "remainders", "counts"])


def merge_runs(remainders: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs of remainders, adding the counts of equal ones."""
    if not remainders:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    every, n = np.concatenate(remainders), np.concatenate(counts)
    order = np.argsort(every, kind="stable")
    every, n = every[order], n[order]
    starts = np.flatnonzero(np.r_[True, every[1:] != every[:-1]]) if len(every) else np.empty(0, int)
    return every[starts], (np.add.reduceat(n, starts) if len(starts) else n)


def partition_filters(prints: DataFrame, quotient_bits: int = 10) -> DataFrame:
    """Counting quotient filters over column ``print``, several rows per partition."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return _encode(values, counts.astype(np.int64), quotient_bits)

        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
            if sum(map(len, held)) >= FLUSH:
                yield flush()
        if held:
            yield flush()

    return prints.select("print").mapInArrow(build, "quotient int, remainders binary, counts binary")


def repeated_fingerprints(filters: DataFrame, quotient_bits: int = 10) -> DataFrame:
    """Merge all filters and list the fingerprints counted more than once, with their counts."""
    def merge(table: pa.Table) -> pa.Table:
        values, counts = merge_runs([np.frombuffer(x, np.uint64) for x in table.column("remainders").to_pylist()],
                                    [np.frombuffer(x, np.int64) for x in table.column("counts").to_pylist()])
        top = np.uint64(table.column("quotient")[0].as_py()) << np.uint64(64 - quotient_bits)
        more = counts > 1
        return pa.table({"print": pa.array((values[more] | top).view(np.int64), pa.int64()),
                         "n": pa.array(counts[more], pa.int64())})

    return filters.groupBy("quotient").applyInArrow(merge, "print long, n long")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     quotient_bits: int = 10) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when all their bytes are; a null text counts as empty. Of
    equal texts the row with the largest id stays. Rows that repeat an id and
    its text are counted and marked like each other. A null id never wins
    over another; a group of null ids only has a null ``keep_id`` and stays.
    An empty table gives an empty result.

    Texts move between tasks only where their fingerprint may repeat, and
    then once per distinct text and task, so a text that a third of all rows
    share costs one row per task. ``quotient_bits`` sets how many pieces the
    merged filter has: one more bit for each doubling above ten billion rows.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("_text"))
    rows = rows.withColumn("print", F.xxhash64("_text"))
    repeated = repeated_fingerprints(partition_filters(rows, quotient_bits), quotient_bits)
    slot = F.shiftrightunsigned("print", 64 - SLOT_BITS)
    bit = F.shiftrightunsigned("print", 58 - SLOT_BITS).bitwiseAND(F.lit(63)).cast("int")
    slots = (repeated.select(slot.alias("slot"), bit.alias("bit"))
             .groupBy("slot").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))
    suspects = rows.join(F.broadcast(slots), slot == F.col("slot")).where(F.getbit("bits", bit) == 1)
    groups = (suspects.groupBy("_text").agg(F.count("*").alias("n"), F.max("doc_id").alias("keep"))
              .where("n > 1").select(F.sha2("_text", 256).alias("sha"), "n", "keep"))
    marked = rows.select("doc_id", F.sha2("_text", 256).alias("text_sha256"))
    keep = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("keep"))
    return marked.join(groups, F.col("text_sha256") == F.col("sha"), "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def without_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; of a repeated row, one stays.

    Rows are matched by id and text together, so no group of copies meets in one task.
    """
    def row_key(row_id: Column, sha: Column) -> Column:
        return F.md5(F.concat_ws(":", F.coalesce(row_id.cast("string"), F.lit("none")), sha))

    gone = (exact_duplicates(docs, id_column, text_column).where("not kept")
            .select(row_key(F.col("doc_id"), F.col("text_sha256")).alias("_row_key")))
    keyed = docs.withColumn("_row_key", row_key(F.col(id_column), F.sha2(whole_text(text_column), 256)))
    return keyed.join(gone, "_row_key", "left_anti").dropDuplicates(["_row_key"]).select(*docs.columns)


def documents_exact_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Exact duplicate groups over the whole ``documents`` table."""
    return exact_duplicates(read_corpus(spark, base))
