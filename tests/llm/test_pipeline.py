"""The whole corpus pipeline on a few made-up documents."""

import random
from collections import Counter

import corpus_pipeline
from tidemart.llm import exact_dedup
from pyspark.sql import functions as F

STOP = "the of and to in is that it as for with was on be by at are this from or an".split()


def made_text(seed, n=120):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(4, 8)))
    return " ".join(rng.choice(STOP) if i % 3 == 0 else word() for i in range(n))


def test_each_stage_takes_effect(spark, tmp_path):
    clean = {i: made_text(i) for i in range(30)}
    near = made_text(100, 3000)
    rows = [(i, text, "en", "web") for i, text in clean.items()]
    rows += [(40 + i, clean[i], "en", "web") for i in range(5)]  # exact copies
    rows += [(50, near, "en", "web"), (51, near + " end", "en", "web")]
    rows += [(60, None, None, None), (61, "", "en", "web"), (62, "too short", "en", "web"), (63, "# | * " * 60, "en", "web")]
    rows += [(70, made_text(70), "en", "books")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.withColumn("n_chars", F.length("text")).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    left = {p.doc_id for p in pieces}
    assert left == {*range(5, 30), *range(40, 45), 70} | (left & {50, 51}) and len(left & {50, 51}) == 1
    ids, sizes = Counter(), {}
    for p in pieces:
        ids[p.doc_id] += p.length
        sizes[p.doc_id] = p.doc_tokens
    copies = {i: ids[i] / sizes[i] for i in left}
    assert copies[70] == 2 and all(n == 1 for i, n in copies.items() if i != 70)  # the small source comes twice


def test_equal_fingerprints_join_no_different_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *columns: F.lit(7).cast("long"))
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, "c")], "doc_id long, text string")
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(rows).collect()}
    assert got == {1: (3, 2), 2: (2, 1), 3: (3, 2), 4: (4, 1)}
