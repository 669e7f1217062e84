"""Filter audit, fill-in-middle and SentencePiece encoding against plain versions on small made-up rows."""

import re
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tidemart.llm import filter_audit, infilling, pieces

TEXTS = [None, "", " ", "a", "\t\n", "one two  three\n\nfour ", "é 😀\xa0ü 中文字 x", "<P> in the text", "a<S>b", "a < P > b",
         "word " * 30_000, "x" * 20_000, "ends with <", "MP> S> <", "one two  three\n\nfour "] + [f"Text {i} of many, é." for i in range(60)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "other", 1) for i, t in enumerate(TEXTS)] + [(None, "no id here", "other", 1), (5, TEXTS[5], "other", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, output string, n int").repartition(3)


def plain_infilling(row_id, text):
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = sha256(f"42:{'' if row_id is None else row_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_and_back(docs):
    made = infilling.restored(infilling.fill_in_middle(docs)).collect()
    assert len(made) == len(TEXTS) + 2
    for r in made:
        text = "no id here" if r.doc_id is None else TEXTS[r.doc_id] or ""
        assert tuple(r)[1:6] == plain_infilling(r.doc_id, text)
        assert r.restored == text
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_pieces_equal_the_library(docs):
    model = pieces.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    made = pieces.decode_pieces(pieces.encode_pieces(docs, model), model).collect()
    assert len(made) == len(TEXTS) + 2
    for r in made:
        text = "no id here" if r.doc_id is None else TEXTS[r.doc_id] or ""
        assert r.ids == [*library.encode(text), library.eos_id()]
        assert r.decoded == library.decode(r.ids)
    assert pieces.encode_pieces(docs.limit(0), model).count() == 0


def test_pieces_of_mixed_signs():
    encoder = pieces.PieceEncoder(pieces.default_model())
    rng = np.random.default_rng(5)
    signs = ["▁", " ", "  ", "a", "th", "the", "\n", "\t", "é", "中", "😀", "\0", "<s>", "<0x41>", "x" * 70, "　", "².", "1", "'s", "</s>"]
    texts = ["".join(rng.choice(signs, rng.integers(0, 30))) for _ in range(1500)]
    assert [np.frombuffer(ids, "<i4").tolist() for ids in encoder.encode_all(texts)] == encoder.library.encode(texts)
    for text in texts[:300]:
        assert encoder.merge(text) == encoder.merge_short(text)


def test_a_vocabulary_of_another_kind_is_refused():
    encoder = pieces.PieceEncoder(pieces.default_model())
    last = max(encoder.ranks.values())
    encoder.ranks = {piece: last - rank for piece, rank in encoder.ranks.items()}
    with pytest.raises(ValueError, match="in another way"):
        encoder.encode_all(["a sentence of several ordinary words"])


def test_filter_audit(spark):
    words = [f"w{i}" for i in range(60)]
    long_text, shout = " ".join(words), " ".join(words).upper()
    texts = [long_text, long_text, shout, "short # text", "short # text", None, "", "same " * 60, long_text + " $", shout, long_text]
    rows = [(i, t, "web" if i % 3 else None, 7) for i, t in enumerate(texts)]
    rows += [(3, "short # text", "web", 7), (None, long_text, "web", 7), (0, long_text, "books", 7)]
    labels = [(1, 1, 0), (1, 1, 0), (1, 0, 1), (3, 0, 1), (10, 1, None), (99, 1, 1), (None, 1, 1)]

    def fails(row):
        text = row[1] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {name for name, bad in {
            "A": len(found) < 50, "B": 100 * len(set(found)) < 65 * len(found),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": row[0] is not None and any((other[1] or "") == text and other[0] is not None and other[0] < row[0] for other in rows),
        }.items() if bad}

    failures = [fails(row) for row in rows]
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, bad in labels if bad == 1 and i is not None}
    orders = ["".join(order) for order in permutations("ABCDE")]
    want = {}
    for part in {row[2] or "" for row in rows}:
        here = [(row[0], failed) for row, failed in zip(rows, failures) if (row[2] or "") == part]
        gone_by = {name: sum(next((x for x in order if x in failed), None) == name for order in orders for _, failed in here)
                   for name in "ABCDE"}
        for order in orders:
            for step, name in enumerate(order, 1):
                before = set(order[:step - 1])
                gone = [i for i, failed in here if name in failed and not failed & before]
                want[part, order, step] = (
                    sum(not failed & {*before, name} for _, failed in here), len(gone),
                    sum(name in failed and bool(failed & before) for _, failed in here), sum(failed == {name} for _, failed in here),
                    sum(i in good for i in gone), sum(i in toxic for i in gone), gone_by[name])
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mask int").repartition(3)
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit(docs, table).collect()}
    assert got == want
    assert filter_audit.audit(docs.limit(0), table).count() == 0


def test_sketch_clears_unique_texts_only(spark):
    rows = spark.range(20_000).select((F.col("id") % 19_000).alias("key")).withColumn("print", F.xxhash64("key")).repartition(5)
    tested = filter_audit.possible_repeats(rows)
    assert tested.where("maybe and key < 1000").count() == 2000
    assert tested.where("maybe and key >= 1000").count() < 400
