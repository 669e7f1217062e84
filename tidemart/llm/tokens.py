"""Byte-level BPE encoding with the ``tokenizers`` library, fast enough for whole corpora.

The library spends most of its time merging the letters of each word. Words
repeat, so their ids are remembered per worker process and only new words go
to the library. A byte-level tokenizer splits every text into words before it
merges, at fixed places, so joining the ids of the words gives the ids of the
text. Plain words go straight to its merge step, without the search for words.
Texts are encoded many at a time: Arrow cuts them into words, Python sees each
distinct word once, and Arrow lays their ids out in the order of the texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

MEMORY = 500_000  # new words after which a worker process forgets those not met since the last time; 200 MB at most

# The vocabulary file of the production jobs, in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.json"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


TOGETHER = 8 << 20  # bytes of text encoded at a time

# Texts where words may not end at each space and line end: runs of white space, also at either end of the
# text, which a tokenizer may take as one word. These, and texts with the sign that marks cuts, are encoded whole.
_UNEVEN = r"^$|^[ \n]|[ \n]$| [ \n]|\n[\s\x0b\x1c-\x1f\x{85}\pZ]|\x00"

# Latin letters or digits, which are one word with the space before them, and the signs behind them,
# which are another. An apostrophe may start a word of its own and is left out.
_PLAIN_WORD = re.compile(r"( ?(?:[A-Za-zÀ-ÖØ-öø-ɏ]+|[0-9]+))([!-&(-/:-@\[-`{-~]*)")


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary: its own where it prints, else one from 256 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in own]
    return {byte: byte for byte in own} | {byte: 256 + place for place, byte in enumerate(others)}


class _Words(dict):
    """Serialized ids by piece of text, found when a piece is first asked for."""

    def __init__(self, tokenizer: Tokenizer, width: int):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer, self.merge, self.letters = tokenizer, tokenizer.model.tokenize, _byte_letters()
        self.codes = [number.to_bytes(width, "little") for number in range(tokenizer.get_vocab_size())]
        self.plain = (tokenizer.normalizer is None and isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
                      and tokenizer.pre_tokenizer.use_regex and not tokenizer.pre_tokenizer.add_prefix_space
                      and all(token.special for token in tokenizer.get_added_tokens_decoder().values()))

    def __missing__(self, piece: str) -> bytes:
        found = self.older.get(piece)
        if found is None:
            match = _PLAIN_WORD.fullmatch(piece) if self.plain else None
            if match is None:
                ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
            elif match[2]:
                return self[match[1]] + self[match[2]]
            else:
                ids = [token.id for token in self.merge(piece.encode().decode("latin-1").translate(self.letters))]
            found = b"".join([self.codes[i] for i in ids])
        self[piece] = found
        return found

    def forget(self) -> None:
        """Drop the words not met since the last call."""
        self.older = dict(self)
        self.clear()


class Encoder:
    """Encodes whole texts with the tokenizer file at ``path``.

    As the library does by itself, a special token's string inside a text
    gives that token; with ``plain_signs`` it is ordinary text.
    """

    def __init__(self, path: str, plain_signs: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_signs
        self.signs = [] if plain_signs else [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words = _Words(self.tokenizer, self.dtype.itemsize)

    def encode(self, text: str) -> np.ndarray:
        """The ids of one ``text``, in the smallest type that holds the vocabulary."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of a column without nulls, as ``encode`` gives them."""
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + TOGETHER, side="right")))
            yield from self._encode_some(texts.slice(start, stop - start).cast(pa.large_string()))
            start = stop

    def _encode_some(self, texts: pa.Array) -> Iterator[np.ndarray]:
        if len(self.words) > MEMORY:
            self.words.forget()
        uneven = pc.match_substring_regex(texts, _UNEVEN)
        for sign in self.signs:
            uneven = pc.or_(uneven, pc.match_substring(texts, sign))
        cut = pc.replace_substring(texts.filter(pc.invert(uneven)), " ", "\0 ")
        pieces = pc.split_pattern(pc.replace_substring(cut, "\n", "\0\n\0"), "\0")
        words = pieces.flatten().dictionary_encode()
        known = pa.array(map(self.words.__getitem__, words.dictionary.to_pylist()), pa.large_binary())
        laid = known.take(words.indices)
        places = np.frombuffer(laid.buffers()[1], np.int64) if len(laid) else np.zeros(1, np.int64)
        ids = np.frombuffer(laid.buffers()[2], self.dtype) if len(laid) else np.empty(0, self.dtype)
        stops = np.cumsum(np.r_[0, pc.list_value_length(pieces).to_numpy(zero_copy_only=False)]).astype(np.int64)
        bounds = iter((places[stops] // self.dtype.itemsize).tolist())
        start = next(bounds)
        for place, whole in enumerate(uneven.to_pylist()):
            if whole:
                yield self.encode(texts[place].as_py())
            else:
                stop = next(bounds)
                yield ids[start:stop]
                start = stop


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker process's encoder for a tokenizer file."""
    return Encoder(path)
