"""Fill-in-middle training texts: part of the corpus is rearranged so that a model learns to fill gaps.

A text is cut at two word boundaries into prefix, middle and suffix. Signs are
put before the three parts in one byte buffer, and two neighbouring blocks of
the buffer change places by three reversals, which needs no second buffer. The
same rotation undone gives the text back, byte for byte.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from .batches import as_texts, columns_and, slices, text_bytes
from .corpus import read_corpus, whole_text

# A word with the white space before it, or the white space at the end of a text.
UNIT = re.compile(rb"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
_FOLLOWING_BYTES = bytes(range(0x80, 0xC0))  # bytes of a character after its first


class Settings(NamedTuple):
    """How a corpus is rearranged. Draws depend on ``seed`` and a row's id alone."""

    percent: int = 50  # of texts to rearrange
    suffix_first_percent: int = 80  # of those, to write as suffix, prefix, middle
    seed: int = 42
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def signs(self) -> tuple[bytes, bytes, bytes]:
        return self.prefix.encode(), self.suffix.encode(), self.middle.encode()


class Rearranged(NamedTuple):
    n: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: bytes


def rotate(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Let ``buffer[start:middle]`` and ``buffer[middle:end]`` change places by three reversals."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def _characters(part: bytes | bytearray) -> int:
    return len(part.translate(None, _FOLLOWING_BYTES))


def rearrange(row_id: int | None, text: bytes, settings: Settings) -> Rearranged:
    """One text in its drawn form: ``plain``, ``psm`` (prefix, suffix, middle) or ``spm`` (suffix, prefix, middle)."""
    ends = [0, *(unit.end() for unit in UNIT.finditer(text))]
    n = len(ends) - 1
    digest = sha256(f"{settings.seed}:{'' if row_id is None else row_id}".encode()).hexdigest()
    one, other, chosen, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    p, s, m = settings.signs()
    if not text or chosen % 100 >= settings.percent or any(sign in text for sign in (p, s, m)):
        return Rearranged(n, "plain", None, None, text)
    first, second = sorted((ends[one % (n + 1)], ends[other % (n + 1)]))
    buffer = bytearray(text)
    buffer[second:second] = s
    buffer[first:first] = m
    buffer[0:0] = p
    middle_at, suffix_at = first + len(p), second + len(p) + len(m)
    suffix_first = order % 100 < settings.suffix_first_percent
    rotate(buffer, 0 if suffix_first else middle_at, suffix_at, len(buffer))
    return Rearranged(n, "spm" if suffix_first else "psm", _characters(text[:first]), _characters(text[first:second]),
                      bytes(buffer))


def put_back(output: bytes, form: str, settings: Settings) -> bytes:
    """The text that ``rearrange`` turned into ``output``."""
    if form == "plain":
        return output
    p, s, m = settings.signs()
    buffer = bytearray(output)
    if form == "spm":
        rotate(buffer, 0, buffer.index(p), len(buffer))
    else:
        rotate(buffer, buffer.index(s), buffer.index(m), len(buffer))
    for sign in (s, m, p):
        at = buffer.index(sign)
        del buffer[at:at + len(sign)]
    return bytes(buffer)


def fill_in_middle(docs: DataFrame, settings: Settings = Settings(), id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``n`` counts the text's words (white space at its end counts as one more).
    A null text counts as empty; empty texts and texts that hold a sign stay
    plain, with null lengths. Rows that repeat an id get the same draws. A null
    id draws as an empty one. Texts of any length are cut anywhere. An empty
    table gives an empty result, and other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids = part.column("doc_id")
                made = [rearrange(i, t, settings) for i, t in zip(ids.to_pylist(), text_bytes(part.column("text")))]
                n, forms, before, between, outputs = zip(*made)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(n, pa.int64()), pa.array(forms), pa.array(before, pa.int64()),
                     pa.array(between, pa.int64()), as_texts(outputs)],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), whole_text(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(made: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Rows of ``fill_in_middle`` with the original text as one more column, ``restored``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "output"):
                texts = [put_back(output, form, settings)
                         for output, form in zip(text_bytes(part.column("output")), part.column("form").to_pylist())]
                yield pa.RecordBatch.from_arrays([*part.columns, as_texts(texts)], names=[*part.schema.names, "restored"])

    return made.mapInArrow(run, columns_and(made, "restored", StringType()))


def documents_fill_in_middle(spark: SparkSession, base: str) -> DataFrame:
    """Form, lengths and digests of every rearranged document and of the text restored from it."""
    return restored(fill_in_middle(read_corpus(spark, base))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"))
