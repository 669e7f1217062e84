"""Duplicate search against comparisons of all pairs and all windows."""

import hashlib
import os
import random
from collections import defaultdict

import pytest

from tidemart.llm import exact_dedup, repeated_spans, simhash
from tidemart.operators.components import connected_components
from tidemart.llm.suffix_index import suffix_order

SCHEMA = "doc_id long, text string, print string, _text int"  # extra columns whose names clash with inner ones


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA).repartition(3)


def test_exact_duplicates(spark):
    rows = [(1, "a b"), (2, "a b"), (3, None), (4, ""), (5, "a b "), (6, "x" * 100_000), (7, "a b"), (7, "a b"), (None, "a b")]
    found = {(r.doc_id, r.text_sha256): r for r in exact_dedup.exact_duplicates(frame(spark, rows)).collect()}
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    for i, t in rows:
        row, ids = found[i, hashlib.sha256((t or "").encode()).hexdigest()], groups[t or ""]
        best = max(x for x in ids if x is not None)
        assert (row.keep_id, row.group_size, row.kept) == (best, len(ids), i == best)
    left = exact_dedup.without_duplicates(frame(spark, rows))
    assert left.columns == ["doc_id", "text", "print", "_text"]
    assert sorted(r.doc_id for r in left.collect()) == [4, 5, 6, 7]


def test_repeated_id_with_different_texts(spark):
    copied, other = "the old mill stands by the river", "seven ships left the harbour at dawn"
    rows = [(3, copied), (5, copied.upper()), (5, other), (None, copied)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in simhash.one_per_group(docs).collect()} == {rows[0], rows[2], rows[3]}
    assert {tuple(r) for r in simhash.one_per_group(docs.where("text != upper(text)")).collect()} == {rows[0], rows[2], rows[3]}


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert repeated_spans.remove_repeated_spans(none).count() == 0


@pytest.mark.parametrize("crowd,distance", [(32, 2), (2, 2), (2, 3)])
def test_near_links_connect_what_all_pairs_connect(spark, monkeypatch, crowd, distance):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    random.seed(crowd + distance)
    prints = {random.getrandbits(64) for _ in range(60)}
    for p in list(prints)[:20]:
        for _ in range(6):
            p ^= 1 << random.randrange(64) | 1 << random.randrange(64)
            prints.add(p)
    nodes = list(enumerate(prints))
    table = spark.createDataFrame([(i, simhash._signed(p)) for i, p in nodes], "node long, print long")
    got = {r.node: r.low for r in connected_components(simhash.near_links(table, distance)).collect()}
    root = {i: i for i, _ in nodes}
    for _ in nodes:
        for i, p in nodes:
            root[i] = min(root[j] for j, q in nodes if (p ^ q).bit_count() <= distance)
    assert {i: got.get(i, i) for i, _ in nodes} == root


def test_simhash_of_short_texts():
    assert simhash.simhash("") == simhash.simhash(" \n") == 0
    assert simhash.simhash("One  TWO") == simhash.simhash("one two") != simhash.simhash("two one")


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.low for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 91: 90}


def test_suffix_order():
    random.seed(5)
    for _ in range(60):
        strings = [bytes(random.choice(b"ab\0\xff") for _ in range(random.randint(0, 12))) for _ in range(6)]
        owner, length, common = suffix_order(strings)
        found = [strings[o][len(strings[o]) - n:] for o, n in zip(owner, length)]
        assert found == sorted(s[i:] for s in strings for i in range(len(s) + 1))
        assert common[1:].tolist() == [len(os.path.commonprefix([a, b])) for a, b in zip(found, found[1:])]


def test_repeated_spans(spark):
    random.seed(9)
    word = lambda: "".join(random.choice("abcdeé") for _ in range(random.randint(1, 9)))
    passages = [" ".join(word() for _ in range(30)) for _ in range(4)]
    texts = [(i, " ".join([word(), random.choice(passages)[random.randint(0, 40):], word(), random.choice(passages)]))
             for i in range(40)] + [(50, None), (51, ""), (52, "z" * 500), (53, "z" * 99), (None, passages[0])]
    got = {r.doc_id: r for r in repeated_spans.remove_repeated_spans(frame(spark, texts)).collect()}
    seen = set()
    for i, t in sorted(texts, key=lambda r: (r[0] is not None, r[0])):
        text = (t or "").encode()
        gone = set()
        for p in range(len(text) - 99):
            if text[p: p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(text[p: p + 100])
        assert bytes(got[i].kept) == bytes(b for p, b in enumerate(text) if p not in gone)
        assert got[i].n_spans == sum(p - 1 not in gone for p in gone)
