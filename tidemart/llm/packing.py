"""Pack documents into sequences of fixed length, in their order, with few cuts inside them.

The token stream of many documents is cut into windows. A window may end
behind a document for free, behind a sentence for a small penalty, and
elsewhere for a larger one. Dynamic programming over the possible cuts finds
the least sum of padding and penalties. The padding of a window is linear in
its start, so the best start for each end is the head of a monotone queue and
the whole search is linear in the number of possible cuts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from .corpus import read_corpus, whole_text
from .tokens import default_tokenizer, encoder

END_OF_DOCUMENT = 1
SENTENCE_CUT, WORD_CUT = 4, 64  # what a cut inside a document costs, in tokens of padding
SHORT_SEQUENCE = 48  # what a sequence of a smaller power of two costs, though it needs no padding
GROUP_TOKENS = 1_000_000  # documents packed together: enough of them to fill this many tokens

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


@lru_cache(maxsize=2)
def sentence_ends(path: str) -> np.ndarray:
    """For each id of the vocabulary, whether a sentence or line may end with it."""
    tokenizer = encoder(path).tokenizer
    texts = (tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size()))
    return np.fromiter((t.rstrip(" \"')")[-1:] in (".", "!", "?", "\n", "。") and t != "" for t in texts), bool)


def possible_cuts(ends: np.ndarray, documents: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted cut positions with their penalties.

    ``ends`` are positions behind sentences and ``documents`` those behind
    documents. Where these lie more than half a window apart, plain positions
    in between are added, so a window can always end somewhere.
    """
    fixed = np.union1d(ends, documents)
    gaps = np.diff(np.r_[0, fixed])
    wide = np.flatnonzero(gaps > length // 2)
    plain = [np.arange(fixed[i] - gaps[i] + length // 8, fixed[i], length // 8) for i in wide]
    cuts = np.unique(np.concatenate([fixed, *plain]).astype(np.int64))
    cost = np.full(len(cuts), WORD_CUT)
    cost[np.isin(cuts, ends)] = SENTENCE_CUT
    cost[np.isin(cuts, documents)] = 0
    return cuts, cost


def choose_windows(cuts: np.ndarray, costs: np.ndarray, length: int) -> list[int]:
    """End positions of the windows with the least padding plus penalties.

    Windows are padded to ``length``, except those of a smaller power of two.
    """
    places = np.r_[0, cuts]
    exact: dict[int, list[int]] = {}
    for power in (1 << k for k in range(length.bit_length() - 1)):
        at = np.searchsorted(places, places - power)
        for j in np.flatnonzero(places[at] == places - power):
            exact.setdefault(int(j), []).append(int(at[j]))
    places_, costs_ = places.tolist(), costs.tolist()
    best, start = [0], [0]
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost so far + position, index), growing from the head
    for j in range(1, len(places_)):
        here = places_[j]
        while places_[queue[0][1]] < here - length:
            queue.popleft()
        value, i = queue[0]
        value += length - here
        for k in exact.get(j, ()):
            if best[k] + SHORT_SEQUENCE < value:
                value, i = best[k] + SHORT_SEQUENCE, k
        value += costs_[j - 1]
        best.append(value)
        start.append(i)
        key = value + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    found, j = [], len(places_) - 1
    while j:
        found.append(places_[j])
        j = start[j]
    return found[::-1]


def pack_group(ids: list[int | None], tokens: list[np.ndarray], ends_sentence: np.ndarray, length: int,
               first_sequence: int) -> tuple[pa.RecordBatch, int]:
    """Pieces of some whole documents, and the number of sequences they fill."""
    sizes = np.fromiter(map(len, tokens), np.int64)
    last = np.cumsum(sizes)
    stream = np.concatenate(tokens)
    cuts, costs = possible_cuts(np.flatnonzero(ends_sentence[stream]) + 1, last, length)
    windows = np.array(choose_windows(cuts, costs, length))
    # A piece ends where its document or its window does.
    stops = np.union1d(last, windows)
    starts = np.r_[0, stops[:-1]]
    doc = np.searchsorted(last, starts, side="right")
    window = np.searchsorted(windows, starts, side="right")
    raw = stream.astype("<u4").tobytes()
    sums = [crc32(raw[4 * a: 4 * b]) for a, b in zip(starts.tolist(), stops.tolist())]
    columns = [pa.array([ids[d] for d in doc], pa.int64()), starts - (last - sizes)[doc], stops - starts,
               np.array(sums, np.int64), sizes[doc], first_sequence + window, starts - np.r_[0, windows][window]]
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names), len(windows)


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = END_OF_DOCUMENT,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts, and its place in a sequence.

    Every id lies in exactly one piece; ``offset`` leaves no gap inside a
    sequence. Documents keep the order of the table within each partition.
    Null and empty texts are the end id alone. Repeated rows are packed one
    by one. An empty table gives an empty result.

    Each task packs its own partition in groups of ``GROUP_TOKENS``, so there
    is no shuffle, and memory holds one group or one document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, ends_sentence = encoder(tokenizer), sentence_ends(tokenizer)
        sequence = TaskContext.get().partitionId() << 40
        ids: list[int | None] = []
        tokens: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for doc_id, found in zip(batch.column(0).to_pylist(), tool.encode_all(batch.column(1))):
                ids.append(doc_id)
                tokens.append(np.append(found, tool.dtype.type(end_id)))
                held += len(tokens[-1])
                if held >= GROUP_TOKENS:
                    pieces, used = pack_group(ids, tokens, ends_sentence, length, sequence)
                    yield pieces
                    sequence, ids, tokens, held = sequence + used, [], [], 0
        if ids:
            yield pack_group(ids, tokens, ends_sentence, length, sequence)[0]

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), whole_text(text_column).alias("text"))
    return rows.mapInArrow(run, SCHEMA)


def documents_packing(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2048 tokens."""
    return pack(read_corpus(spark, base), tokenizer or default_tokenizer())
