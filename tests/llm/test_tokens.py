"""Token stores and packed sequences hold every id exactly once."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemart.llm import packing, token_store
from tidemart.llm.tokens import Encoder, default_tokenizer

TEXTS = ["A small house. " * 400, None, "", "two  spaces", "tab\t\n\t\tend\n\n", "a.b, c... d.) ", "naïve 😀\xa0 x", "same", "same",
         "word " * 5000]


@pytest.fixture(scope="module")
def ids():
    library = Tokenizer.from_file(default_tokenizer())
    return [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)


def test_encoder_equals_the_library(ids):
    encoder = Encoder(default_tokenizer())
    assert [encoder.encode(t or "").tolist() for t in TEXTS] == ids
    assert [found.tolist() for found in encoder.encode_all(pa.array([t or "" for t in TEXTS * 2]))] == ids * 2
    assert list(encoder.encode_all(pa.array([], pa.string()))) == []


def test_encoder_cuts_words_where_the_library_does():
    texts = [a + b + c for a in ("a", "don't", "12") for b in (" ", "\n", "\r\n", "\t ", "\x1c", "\n\x85", "\0", " \u3000", "\n\xa0", "...")
             for c in ("b.", "'s", "</s>", "é", "", "3d\n", "中文 字")]
    encoder = Encoder(default_tokenizer())
    for text, found in zip(texts, encoder.encode_all(pa.array(texts)), strict=True):
        assert found.tolist() == encoder.encode(text).tolist(), text


def test_store_round_trip(spark, docs, ids, tmp_path):
    token_store.write_store(docs, str(tmp_path / "store"), default_tokenizer())
    start = 0
    for row, want in zip(token_store.read_store(spark, str(tmp_path / "store")).orderBy("doc_id").collect(), ids):
        assert (row.start, row.n_tokens) == (start, len(want) + 1)
        assert np.frombuffer(row.ids, "<u4").tolist() == [*want, 2]
        start += row.n_tokens


def test_single_documents_of_a_store(spark, docs, ids, tmp_path):
    path = str(tmp_path / "store")
    token_store.write_store(docs, path, default_tokenizer())
    assert token_store.stored_frames(spark, path, [5]).count() == 1
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in token_store.read_documents(spark, path, [0, 5, len(ids) - 1, 999]).collect()}
    assert got == {i: [*ids[i], 2] for i in (0, 5, len(ids) - 1)}


def test_special_strings_in_texts():
    texts = pa.array(["a<|endoftext|>b", "no sign here, just words"])  # made up for the test
    library = Tokenizer.from_file(default_tokenizer())
    for plain in (False, True):
        library.encode_special_tokens = plain
        want = [library.encode(t, add_special_tokens=False).ids for t in texts.to_pylist()]
        assert [found.tolist() for found in Encoder(default_tokenizer(), plain).encode_all(texts)] == want
        assert len(want[0]) == (9 if plain else 3)


def test_packing(docs, ids):
    pieces = packing.pack(docs, default_tokenizer(), length=256).orderBy("doc_id", "start").collect()
    at = {i: 0 for i in range(len(ids))}
    for p in pieces:
        want = np.array([*ids[p.doc_id], 1], "<u4")
        assert p.start == at[p.doc_id] and p.doc_tokens == len(want)
        assert p.ids_crc32 == crc32(want[p.start: p.start + p.length].tobytes())
        at[p.doc_id] += p.length
    assert at == {i: len(x) + 1 for i, x in enumerate(ids)}
    padding = 0
    for sequence in {p.sequence_id for p in pieces}:
        here = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        ends = np.cumsum([n for _, n in here])
        assert [o for o, _ in here] == [0, *ends[:-1]] and ends[-1] <= 256
        padding += 0 if int(ends[-1]).bit_count() == 1 else 256 - ends[-1]
    assert padding < 0.08 * sum(at.values())


def test_windows_cost_no_more_than_any_other_choice():
    rng = np.random.default_rng(3)
    for _ in range(20):
        cuts = np.unique(rng.integers(1, 60, 12))
        costs = rng.integers(0, 9, len(cuts))
        gaps = np.diff(np.r_[0, cuts])
        length = 16
        if gaps.max() > length:
            continue
        places, price = [0, *cuts.tolist()], [0, *costs.tolist()]

        def cost(i, j):
            n = places[j] - places[i]
            pad = min(length - n, packing.SHORT_SEQUENCE if n < length and n.bit_count() == 1 else length)
            return price[j] + pad

        best = [0]
        for j in range(1, len(places)):
            best.append(min(best[i] + cost(i, j) for i in range(j) if places[j] - places[i] <= length))
        chosen = [0, *(places.index(e) for e in packing.choose_windows(cuts, costs, length))]
        assert sum(cost(i, j) for i, j in zip(chosen, chosen[1:])) == best[-1]
