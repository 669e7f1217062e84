"""Token ids on disk: one compressed frame per document, with a shared dictionary and an index.

A store is a folder. ``dictionary`` holds the zstandard dictionary; it is
trained on the serialized ids of short documents, which gain most from it.
``blocks`` holds Parquet rows of a few megabytes each, in ascending id order:

* ``shard``, ``block``: place of the row in the order of the store
* ``dictionary``: SHA-256 of the dictionary that its frames need
* ``doc_ids``, ``n_tokens``, ``offsets``: one entry per document
* ``start``: ids in the shard before this block
* ``payload``: the frames, one behind another; a document's frame starts at its offset

One document is read by picking its row over the ids and decompressing its
frame alone. Ids are unsigned little-endian integers of ``width`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..session import scratch_dir
from .corpus import read_corpus, whole_text
from .tokens import default_tokenizer, encoder

END_OF_TEXT = 2
BLOCK_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
# The dictionary learns from at most this many texts of at most this many characters, chosen by hash.
SAMPLES, SAMPLE_CHARS = 2000, 2000

BLOCKS = ("shard int, block int, dictionary string, width int, start long, doc_ids array<long>, "
          "n_tokens array<long>, offsets array<long>, payload binary")


def _ids(texts: pa.Array, tokenizer: str, end_id: int) -> Iterator[bytes]:
    """The serialized ids of each text, ``end_id`` included."""
    tool = encoder(tokenizer)
    end = tool.dtype.type(end_id).tobytes()
    return (ids.tobytes() + end for ids in tool.encode_all(texts))


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int = END_OF_TEXT, text_column: str = "text") -> bytes:
    """A dictionary for the ids of short texts; empty where there is too little text to learn from."""
    text = whole_text(text_column)
    short = docs.select(text.alias("text")).where(F.length("text").between(1, SAMPLE_CHARS)).select(
        "text", F.xxhash64("text").alias("place"))
    # The places alone come first: a few bytes from each task, not a few megabytes.
    last = short.select("place").orderBy("place").limit(SAMPLES).agg(F.max("place")).first()[0]
    picked = short.where(F.col("place") <= last).dropDuplicates(["text"]).collect() if last is not None else []
    texts = [row["text"] for row in sorted(picked, key=lambda row: row["place"])]
    samples = list(_ids(pa.array(texts, pa.string()), tokenizer, end_id))
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 8)
    try:
        return zstandard.train_dictionary(size, samples).as_bytes() if size >= 256 else b""
    except zstandard.ZstdError:  # too few samples, or all alike
        return b""


def _shared(dictionary: bytes, level: int | None = None) -> dict:
    """Arguments that make a (de)compressor use the dictionary, digested once for all documents."""
    if not dictionary:
        return {}
    digest = zstandard.ZstdCompressionDict(dictionary)
    if level is not None:
        digest.precompute_compress(level=level)
    return {"dict_data": digest}


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_OF_TEXT,
                id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text and write a new store at ``path``.

    ``end_id`` is appended to each document. Null texts count as empty. Null
    ids come first; rows that repeat an id are stored one behind another.
    Tasks write through Spark, so a lost executor's rows are written again.
    An empty table makes a store without documents.
    """
    dictionary = train_dictionary(docs, tokenizer, end_id, text_column)
    name = sha256(dictionary).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shrink = zstandard.ZstdCompressor(level=LEVEL, **_shared(dictionary, LEVEL)).compress
        width, shard = encoder(tokenizer).dtype.itemsize, TaskContext.get().partitionId()
        ids, counts, frames = [], [], []
        number = start = held = 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, frames)])
            row = {"shard": shard, "block": number, "dictionary": name, "width": width, "start": start,
                   "doc_ids": ids, "n_tokens": counts, "offsets": ends[:-1].tolist(), "payload": b"".join(frames)}
            kinds = [pa.int32(), pa.int32(), pa.string(), pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), kinds)], names=list(row))

        for batch in batches:
            for doc_id, raw in zip(batch.column(0).to_pylist(), _ids(batch.column(1), tokenizer, end_id)):
                ids.append(doc_id)
                counts.append(len(raw) // width)
                frames.append(shrink(raw))
                held += len(frames[-1])
                if held >= BLOCK_BYTES:
                    yield block()
                    number, start, held = number + 1, start + sum(counts), 0
                    ids, counts, frames = [], [], []
        if ids:
            yield block()

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), whole_text(text_column).alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, BLOCKS)
     .write.parquet(f"{path}/blocks"))
    docs.sparkSession.createDataFrame([(name, bytearray(dictionary))], "name string, content binary").coalesce(1) \
        .write.parquet(f"{path}/dictionary")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: ``doc_id, start, n_tokens, ids``.

    ``ids`` are unsigned 32-bit little-endian integers; ``start`` counts the
    ids of all documents before this one.
    """
    dictionaries = {row["name"]: bytes(row["content"]) for row in spark.read.parquet(f"{path}/dictionary").collect()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grow = zstandard.ZstdDecompressor(**_shared(dictionaries[row["dictionary"]])).decompress
                ends = [*row["offsets"][1:], len(row["payload"])]
                kind = f"<u{row['width']}"
                starts = row["start"] + np.cumsum([0, *row["n_tokens"][:-1]])
                ids = [np.frombuffer(grow(row["payload"][a:b]), kind).astype("<u4").tobytes()
                       for a, b in zip(row["offsets"], ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(ids), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(starts, pa.int64()), pa.array(row["n_tokens"], pa.int64()), pa.array(ids, pa.binary())],
                    names=["shard", "doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    documents = blocks.mapInArrow(run, "shard int, doc_id long, start long, n_tokens long, ids binary")
    # One row per shard, so as many as tasks wrote the store.
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = sizes.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    return documents.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def stored_frames(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The frames of single documents, cut out by the offset index: ``doc_id, dictionary, width, frame``."""
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    placed = blocks.where(F.exists("doc_ids", lambda i: i.isin(*doc_ids))).select(
        "dictionary", "width", "offsets", "payload", F.posexplode("doc_ids").alias("at", "doc_id")).where(F.col("doc_id").isin(*doc_ids))
    start = F.get("offsets", "at")
    end = F.coalesce(F.get("offsets", F.col("at") + 1), F.octet_length("payload"))
    return placed.select("doc_id", "dictionary", "width",
                         F.substring("payload", (start + 1).cast("int"), (end - start).cast("int")).alias("frame"))


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id, ids`` of single documents; no other frame is decompressed. Unknown ids give no row."""
    dictionaries = {row["name"]: bytes(row["content"]) for row in spark.read.parquet(f"{path}/dictionary").collect()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grow = zstandard.ZstdDecompressor(**_shared(dictionaries[row["dictionary"]])).decompress
                ids = np.frombuffer(grow(row["frame"]), f"<u{row['width']}").astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([row["doc_id"]], pa.int64()), pa.array([ids], pa.binary())],
                                                 names=["doc_id", "ids"])

    return stored_frames(spark, path, doc_ids).mapInArrow(run, "doc_id long, ids binary")


def documents_token_store(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Store the whole ``documents`` table and list its documents as read back, with a checksum of their ids."""
    path = scratch_dir(spark, "token-store")
    write_store(read_corpus(spark, base), path, tokenizer or default_tokenizer())
    return read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
