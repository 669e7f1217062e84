"""SentencePiece encoding and decoding for vocabularies of merge type.

A text's characters are merged pair by pair, the pair of best score first. An
agenda holds the adjacent pairs that the vocabulary knows, ordered by score and
then by place. Texts are cut into words where no piece of the vocabulary crosses
the border, so merging each word on its own gives the same ids, and a word's ids
are found once per worker process. The ``sentencepiece`` library checks the
words that are new in each Arrow batch, and decodes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from .batches import columns_and, slices
from .corpus import read_corpus, whole_text

# The vocabulary file of the production jobs, in the folder that TOKENIZER_DIR names.
VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space inside pieces
MEMORY = 300_000  # words after which a worker process starts its memory anew
# Ways to cut a text into words, finest first: at each change between Latin letters and other characters and before
# white space, or only there.
LATIN = "A-Za-zÀ-ɏ"
WORDS = f" *[{LATIN}]+| *[^{LATIN} ]+| +", " *[^ ]+| +"
TEXT_AT_ONCE = 2 << 20  # bytes; their words take about forty times as much
LONG_WORD = 60  # characters; longer words are encoded each time they occur
NEVER = 1 << 30  # rank of a pair that the vocabulary lacks


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class PieceEncoder:
    """Encodes texts with the model file at ``path``: merge type, byte fallback, no rewriting of characters."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        lib = self.library
        if lib.normalize("A  ﬁ ") != f"{SPACE}A {SPACE}ﬁ{SPACE}":
            raise ValueError("only models that take texts as they are, behind one space, can be used")
        bytes_of = [lib.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self.byte_ids = [lib.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if lib.unk_id() in self.byte_ids:
            raise ValueError("the model must write unknown characters as bytes")
        self.ids = {lib.id_to_piece(i): i for i in range(lib.get_piece_size())
                    if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))}
        order = {score: rank for rank, score in enumerate(sorted({lib.get_score(i) for i in self.ids.values()}, reverse=True))}
        self.ranks = {piece: order[lib.get_score(i)] for piece, i in self.ids.items()}
        whole = (pattern for pattern in map(re.compile, WORDS)
                 if all(pattern.fullmatch(piece.replace(SPACE, " ")) for piece in self.ids))
        self.words = next(whole, None)
        if self.words is None:
            raise ValueError("the model has pieces of several words")
        self.known: dict[str, bytes] = {}

    def merge_short(self, text: str) -> list[str]:
        """The pieces of a short ``text``: the agenda is a plain list, in the order of the text."""
        rank_of = self.ranks.get
        symbols = list(text)
        agenda = [rank_of(a + b, NEVER) for a, b in zip(text, text[1:])]
        while agenda and (best := min(agenda)) != NEVER:
            place = agenda.index(best)
            symbols[place] += symbols.pop(place + 1)
            del agenda[place]
            if place:
                agenda[place - 1] = rank_of(symbols[place - 1] + symbols[place], NEVER)
            if place < len(agenda):
                agenda[place] = rank_of(symbols[place] + symbols[place + 1], NEVER)
        return symbols

    def merge(self, text: str) -> list[str]:
        """The pieces of a ``text`` of any length: the agenda is a heap, and a merge costs its logarithm."""
        rank_of, size = self.ranks.get, len(text)
        symbols = [*text, ""]
        after, before = list(range(1, size + 2)), list(range(-1, size))
        # The rank of each symbol joined with the next; an entry of the agenda that differs from it is out of date.
        ranks = [rank_of(a + b, -1) for a, b in zip(text, text[1:])] + [-1, -1]
        agenda = [rank << 32 | place for place, rank in enumerate(ranks) if rank >= 0]
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            place = entry & 0xFFFFFFFF
            if ranks[place] != entry >> 32:
                continue
            taken = after[place]
            symbols[place] += symbols[taken]
            symbols[taken], ranks[taken] = "", -1
            following = after[place] = after[taken]
            before[following] = place
            for left, right in ((before[place], place), (place, following)):
                if left >= 0:
                    ranks[left] = rank = rank_of(symbols[left] + symbols[right], -1) if right < size else -1
                    if rank >= 0:
                        heappush(agenda, rank << 32 | left)
        return [symbol for symbol in symbols if symbol]

    def word_ids(self, word: str) -> list[int]:
        """Ids of one word; a character that the vocabulary lacks is written as its bytes."""
        found: list[int] = []
        merge = self.merge_short if len(word) <= LONG_WORD else self.merge
        for piece in merge(word.replace(" ", SPACE)):
            if piece in self.ids:
                found.append(self.ids[piece])
            else:
                found += [self.byte_ids[value] for value in piece.encode()]
        return found

    def check(self, words: list[str], found: list[list[int]]) -> None:
        """Raise where the library encodes a word in another way."""
        leads = {lead: len(self.library.encode(lead)) for lead in ".x"}  # one of them has a border to any word
        lead_of = ["." if re.match(f"[{LATIN}]", word) else "x" for word in words]
        expected = self.library.encode([lead + word for lead, word in zip(lead_of, words)], num_threads=1)
        for lead, word, ids, theirs in zip(lead_of, words, found, expected):
            if ids != theirs[leads[lead]:]:
                raise ValueError(f"the sentencepiece library encodes {word[:80]!r} in another way")

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian signed 32-bit integers."""
        split = [self.words.findall(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        if len(self.known) > MEMORY:
            self.known = {}
        new = list({word for words in split for word in words if word not in self.known})
        found = [self.word_ids(word) for word in new]
        self.check(new, found)
        self.known.update((word, np.array(ids, "<i4").tobytes()) for word, ids in zip(new, found))
        encoded = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > LONG_WORD:
                del self.known[word]
        return encoded


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker process's encoder for a model file."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str, end_id: bool = True, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``, as the sentencepiece library encodes its whole text.

    With ``end_id`` the model's end id closes each text. A null text counts as
    empty and has no other id. Repeated rows and null ids give a row each; an
    empty table gives an empty result, and other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        end = np.array([encoder.library.eos_id()] if end_id else [], "<i4").tobytes()
        for batch in batches:
            for part in slices(batch, "text", TEXT_AT_ONCE):
                found = [ids + end for ids in encoder.encode_all(part.column("text").to_pylist())]
                stops = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], names=["doc_id", "ids"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), whole_text(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Rows with column ``ids`` and the library's text for them as one more column, ``decoded``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = piece_encoder(model).library
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = library.decode(part.column("ids").to_pylist(), num_threads=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=[*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, columns_and(encoded, "decoded", StringType()))


def documents_sentencepiece(spark: SparkSession, base: str) -> DataFrame:
    """Id count and digests of every document's ids and of the text decoded from them."""
    model = default_model()
    return decode_pieces(encode_pieces(read_corpus(spark, base), model), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
