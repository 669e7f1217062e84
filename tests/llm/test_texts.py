"""Measures, licences, URL lists, mixing and chat formatting on small made-up rows."""

import random
import re
from collections import Counter
from datetime import datetime
from math import log

from pyspark.sql import functions as F

from tidemart.llm import chat_format, license_scan, mixing, quality, url_lists


def repeated(words):
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    return len({j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)})


def test_quality_measures(spark):
    block = "one two three four five six seven eight nine ten"
    texts = [None, "", " \n ", "word", block, f"{block} x {block}", "a " * 30, f"{block}\n{block}\r\n\n{block}\n",
             "# a | b <c>\n# a | b <c>", f"{block} {block[:30]} é {block}" * 40]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality.quality_report(rows).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        n = repeated(words)
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), n), text
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 20 or 100 * n > 30 * len(words))
        assert not (r.kept and r.base_failed)


def test_good_text_is_kept(spark):
    good = "The house by the river was built in the spring and it has a small garden with old trees that bear fruit."
    rows = spark.createDataFrame([(1, good, 5), (2, "| x | " * 30, 5), (3, None, 5)], "doc_id long, text string, n_words int")
    assert [tuple(r) for r in quality.passing(rows).collect()] == [(1, good, 5)]


def test_clean_text_in_any_language_is_kept(spark):
    # Clean sentences, and one of made-up words without any function word.
    texts = [("ru", "Старый дом у реки построили весной, и рядом с ним есть небольшой сад, где растут яблони, груши и вишни, а летом цветут розы."),
             ("pl", "Stary dom nad rzeką zbudowano wiosną, a obok niego jest mały ogród, gdzie rosną jabłonie, grusze i wiśnie, latem zaś kwitną tam róże."),
             ("en", " ".join(f"worda{chr(97 + i)}" for i in range(24)))]
    rows = spark.createDataFrame([(i, lang, text) for i, (lang, text) in enumerate(texts)], "doc_id long, lang string, text string")
    assert [(r.doc_id, r.kept, r.failed_rules) for r in quality.quality_report(rows).orderBy("doc_id").collect()] == [
        (0, True, []), (1, True, []), (2, False, ["few_stop_words"])]
    assert quality.passing(rows).count() == 2 and quality.quality_report(rows.limit(0)).count() == 0


def test_licenses(spark):
    texts = ["Released under the MIT License.", "x\nThis work is licensed under the GNU General Public License, version 3.",
             "CC BY-NC cc by nc; under\nthe mit license", None, "the public work is under this", "Apache License, Version 20"]
    got = {r.doc_id: r for r in license_scan.scan_licenses(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [(got[i].base_labels, got[i].labels) for i in range(6)] == [
        ("mit", "mit"), ("", "gpl-3"), ("cc-by-nc,mit", "cc-by-nc,mit"), ("", ""), ("", ""), ("", "")]
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].last_word) == (10, 3, 0, 6)
    assert got[3].n_words == 0 and got[3].first_word is None and got[3].score == 0


def test_wrapped_notices(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted"
    mpl = ("This Source Code Form is subject to the terms of the Mozilla Public\n"
           "License, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one.")
    texts = [bsd, mpl, "A word before.\n\n# " + mpl.replace("\n", "\n# "), "\n".join(bsd.split()), "Released under the terms\nof the MIT License"]
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.labels for r in rows.orderBy("doc_id").collect()] == ["bsd", "mpl-2", "mpl-2", "bsd", "mit"]


def test_other_licenses_with_the_same_wording(spark):
    texts = {
        "Released under the BSD license.": "", "Released under the Apache License.": "", "Licensed under CC BY 4.0.": "",
        "CC BY-SA 4.0": "", "Licensed under CC BY-SA 4.0.": "", "Licensed under the Apache License, Version 1.0.": "",
        "This work is licensed under the GNU General Public License, version 2.\n3 files": "",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "",
        "Released under the BSD license.\nPrinted by the MIT Press": "",
        "Released under the terms of the MIT/X11 license": "mit", "Released under MIT license": "mit",
        "Licensed under version 2.0 of the Apache License": "apache-2", "Licensed under CC BY NC-SA 4.0": "cc-by-nc",
        "This work is licensed under the GNU General Public License v3": "gpl-3",
        "This work is licensed under the GNU General Public License, version 2 or version 3": "gpl-3",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v2.0": "mpl-2"}
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {text: r.labels for text, r in zip(texts, rows.orderBy("doc_id").collect())} == texts


def test_full_texts_and_prose(spark):
    head = "Copyright (c) 2024 A. Writer\n\n"
    texts = {
        head + "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation "
        "files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software is\nfurnished to "
        "do so, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all\ncopies or "
        "substantial portions of the Software.": "mit",
        head + "This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as "
        "published by\n * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.": "gpl-3",
        "# SPDX-License-Identifier: MIT\nimport os": "mit", "// SPDX-License-Identifier: BSD-3-Clause": "bsd",
        "SPDX-License-Identifier: GPL-2.0-only": "",
        # Ordinary prose, made up for the test, with most words of the BSD notice spread over a paragraph.
        "The editor stores drafts in source and binary forms. You can use it with or without a network. Changes are permitted at any time, "
        "and every modification is kept.": "",
    }
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.labels for r in rows.orderBy("doc_id").collect()] == list(texts.values())


def test_license_join_equals_a_search_of_all_blocks(spark):
    templates = {"a": "one two three four five six seven", "b:long": " ".join(f"t{i}" for i in range(30)), "c": "two four six eight"}
    rng = random.Random(4)
    vocabulary = sorted({w for t in templates.values() for w in t.split()}) + [f"x{i}" for i in range(25)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([0, 5, 30, 250]))) for _ in range(60)]
    texts += [" ".join(["x1"] * n + list(map(str, t.split()))) for t in templates.values() for n in (0, 17, 39, 90)]

    def labels(text):
        words = text.split()
        return ",".join(sorted({key.partition(":")[0] for key, t in templates.items() for step in [20 if len(t.split()) <= 20 else 100]
                                for i in range(0, len(words), step)
                                if len(set(t.split()) & set(words[i:i + 2 * step])) >= 0.8 * len(set(t.split())) - 1e-9}))

    got = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), phrases={"z": "zz"},
                                     templates=templates, names={})
    assert [r.labels for r in got.orderBy("doc_id").collect()] == list(map(labels, texts))


def test_license_join_order(spark):
    words = spark.createDataFrame([("the",), ("the",), ("mit",)], "word string")
    order = license_scan.rarest_first(words, ["mit", "the", "under"])
    assert order == ["under", "mit", "the"]
    assert license_scan.template_index(order, {"x": "the mit under the"}, 0.6) == [("x", order, 2)]
    # Five words each: only the two behind the block's fourth place are left to share.
    left = license_scan.shared_at_most(*map(F.lit, (5, 3, 5, 0)))
    assert spark.range(1).select(left).first()[0] == 2


def test_url_lists_as_of(spark):
    day = lambda d: datetime(2025, 1, d)
    entries = spark.createDataFrame([
        ("spam", "bad.example", day(3), "add"), ("spam", "bad.example", day(5), "remove"), ("spam", "bad.example", day(9), "add"),
        ("adult", "a.bad.example/x", day(1), "add"), ("spam", None, day(1), "add"),
        ("adult", "Pages.example/Some/Page", day(1), "add")],
        "list string, entry string, listed_at timestamp, action string")
    urls = [("http://u@A.bad.example:80/x/?q#f", 4, ["adult", "spam"]), ("http://a.bad.example/x", 5, ["adult"]),
            ("https://bad.example./", 9, ["spam"]), ("https://notbad.example/", 9, []), ("no url", 4, []), (None, 4, []),
            ("http://PAGES.example/Some/Page?q", 4, ["adult"]), ("http://pages.example/some/page", 4, [])]
    captures = spark.createDataFrame([(i, u, day(d)) for i, (u, d, _) in enumerate(urls)],
                                     "page_id long, url string, fetched_at timestamp")
    got = {r.page_id: r for r in url_lists.judge_captures(captures, entries).collect()}
    assert [got[i].lists for i in range(len(urls))] == [x for _, _, x in urls]
    assert got[0].matched == "a.bad.example/x"


def test_every_capture_equals_a_plain_lookup(spark):
    day = lambda d: datetime(2025, 1, d)
    deep = lambda n: ".".join(["a"] * n) + ".bad.example"
    events = [("spam", "bad.example", 3, "add"), ("spam", "bad.example", 6, "remove"), ("spam", "a.bad.example", 5, "add"),
              ("six", "[2001:DB8::1]", 2, "add"), ("six", "[2001:db8::2]/x", 2, "add"), ("six", "[::ffff:192.0.2.1]", 4, "add")]
    hosts = ["bad.example", deep(1), deep(20), deep(130), deep(3000), "abad.example", "example", "[2001:db8::1]", "[2001:db8::2]", "[2001:db8::3]",
             "[::ffff:192.0.2.1]", "0.2.1]", "192.0.2.1"]
    captures = [(i, f"http://{host}{port}/x", day(d)) for i, (host, port, d) in enumerate(
        (host, port, d) for host in hosts for port in ("", ":8080") for d in range(1, 9))]

    def listed(url, when):
        host = re.match(r"http://(\[.*?\]|[^:/]*)", url)[1]
        state = {}
        for name, entry, d, action in events:  # in the order of their days for each entry
            if day(d) <= when:
                state[name, entry.lower()] = action
        names = {host, host + "/x"} | ({host[i + 1:] for i, c in enumerate(host) if c == "."} if host[0] != "[" else set())
        return sorted({name for (name, entry), action in state.items() if action == "add" and entry in names})

    got = url_lists.judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame([(n, e, day(d), a) for n, e, d, a in events], "list string, entry string, listed_at timestamp, action string"))
    assert {r.page_id: r.lists for r in got.collect()} == {i: listed(url, when) for i, url, when in captures}


def test_mixing(spark):
    rows = [(i, "word " * 8, "big") for i in range(400)] + [(1000 + i, "word " * 8, "small") for i in range(40)] + \
           [(2000 + i, None, None) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mixing_plan(docs, target_entropy=1.0, max_repeats=3.0)
    tokens = {r.source: (r.n, r.mixed) for r in plan.groupBy("source").agg(
        F.sum("n_tokens").alias("n"), F.sum(F.col("n_tokens") * F.col("copies")).alias("mixed")).collect()}
    assert plan.where("copies < 1").count() == 0 and plan.where("copies > 3").count() == 0
    assert tokens["big"][1] == tokens["big"][0]
    assert tokens[None][1] >= 2.9 * tokens[None][0]
    assert tokens["small"][0] < tokens["small"][1] < 3 * tokens["small"][0]
    # The largest source has ten times the tokens of "small" and forty times those of the one without a name.
    totals = plan.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    sizes = [r.tokens for r in totals.collect()]
    exponent = mixing.find_exponent(totals, max_repeats=3.0)
    assert abs(exponent - (1 - log(3) / log(max(sizes) / min(sizes)))) < 1e-6
    weights = {r.source: r.weight for r in plan.select("source", "weight").distinct().collect()}
    for r in totals.collect():
        assert abs(weights[r.source] - r.tokens ** exponent / sum(n ** exponent for n in sizes)) < 1e-6
    assert mixing.mixed(docs, max_repeats=3.0).columns == docs.columns
    assert mixing.mixing_plan(docs.limit(0), max_repeats=3.0).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns that hold control strings and backslashes.
    turns = [(1, 0, None, "\\<|end|>\\"), (1, 1, "assistant", "</s>[INST] \\[ok] <\\|"), (1, 2, "user", None),
             (2, 5, "assistant", "é\n"), (2, 5, "assistant", "é\n"), (None, 0, "user", "no id"), (None, 1, "assistant", "none")]
    made = chat_format.format_conversations(chat_format.linear_messages(
        spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")))
    got = {r.tree: r for r in made.select("tree", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
                                          chat_format.read_learned(F.col("formatted"), F.col("learned")).alias("loss")).collect()}
    for tree, loss in ((1, turns[1][3]), (2, "é\né\n"), (None, "none")):
        assert [(t.role, t.text) for t in got[tree].turns] == [(r or "", t or "") for i, _, r, t in turns if i == tree]
        assert got[tree].loss == loss
    assert "[INST]" not in got[1].formatted and got[1].formatted.count("<|end|>") == 3


def test_best_branch(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9),
            (1, 4, 3, "user", "thanks", None), (2, 1, 2, "user", "circle", 1.0), (2, 2, 1, "user", "circle", 1.0)]
    made = chat_format.format_conversations(spark.createDataFrame(
        rows, "tree long, node long, parent long, role string, text string, score double"), branches=2)
    assert [(r.tree, r.leaf) for r in made.orderBy("rank").collect()] == [(1, 4), (1, 2)]


def test_branches_equal_those_found_one_by_one(spark):
    # Made-up trees: a long thread with a reply to every message, random trees, a circle with a tail, a lost parent.
    dice = random.Random(3)
    parents = {(1, i): i - 1 if i else None for i in range(37)} | {(1, 100 + i): i for i in range(37)}
    parents |= {(t, i): dice.randrange(i) if i else None for t in range(2, 8) for i in range(12)}
    parents |= {(8, 1): 2, (8, 2): 1, (8, 3): 2, (8, 4): None, (8, 5): 77, (None, 1): None, (None, 2): 1}
    scores = {key: dice.choice([None, 0.25, 0.5, 1.0]) for key in parents}
    wanted = {}
    for tree in {t for t, _ in parents}:
        nodes = {n for t, n in parents if t == tree}
        ranked = []
        for leaf in nodes - {parents[tree, n] for n in nodes}:
            path = [leaf]
            while parents[tree, path[-1]] in nodes and len(path) <= len(nodes):
                path.append(parents[tree, path[-1]])
            if len(path) <= len(nodes):
                ranked.append((-sum(scores[tree, n] or 0.0 for n in path) / len(path), leaf, path[::-1]))
        wanted |= {(tree, rank): (leaf, [f"m{n}" for n in path]) for rank, (_, leaf, path) in enumerate(sorted(ranked)[:3], 1)}
    made = chat_format.format_conversations(spark.createDataFrame(
        [(t, n, p, "user", f"m{n}", scores[t, n], "extra") for (t, n), p in parents.items()],
        "tree long, node long, parent long, role string, text string, score double, leaf string"), branches=3)
    got = made.select("tree", "rank", "leaf", chat_format.read_turns(F.col("formatted")).alias("turns")).collect()
    assert {(r.tree, r["rank"]): (r.leaf, [t.text for t in r.turns]) for r in got} == wanted


def test_no_messages(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat_format.formatted_digest(empty).collect() == []
