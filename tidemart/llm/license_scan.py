"""Licence notices in texts: exact phrases, and blocks that contain most of a notice's words.

The second part is an exact set-similarity join between text blocks and notice
templates. Blocks are overlapping windows of a fixed number of words, so a
notice may stand anywhere and be wrapped over several lines, and a long
paragraph never counts as one block. Words are ordered by how many documents have them,
rarest first. A block that contains the required share of a template must
have one of the template's first few words in that order (prefix filter),
enough words at all (length filter), and enough words left behind the shared
one (positional filter). What passes is verified word by word, so no block
over the threshold is missed and none below it is reported.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .corpus import read_corpus, saved, whole_text

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence by themselves.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

# Words from one block to the next; a block has twice as many. A template is looked for in the blocks of the first
# step that is as long as itself, so all of it stands in one block.
STEPS = 20, 100

# Usual notices, and the operative wording or file header of each licence; a block with most of the words of one
# carries its label, the part of the name before the colon.
TEMPLATES = {
    "mit": "released under the mit license",
    "apache-2": "licensed under the apache license version 2 0",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "gpl-3": "this work is licensed under the gnu general public license version 3",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "mit:text": """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
        documentation files the software to deal in the software without restriction including without limitation the rights to
        use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the
        software is furnished to do so subject to the following conditions the above copyright notice and this permission notice
        shall be included in all copies or substantial portions of the software""",
    "bsd:text": """redistribution and use in source and binary forms with or without modification are permitted provided that the
        following conditions are met redistributions of source code must retain the above copyright notice this list of conditions
        and the following disclaimer redistributions in binary form must reproduce the above copyright notice this list of
        conditions and the following disclaimer in the documentation and or other materials provided with the distribution""",
    "apache-2:header": """licensed under the apache license version 2 0 the license you may not use this file except in compliance
        with the license you may obtain a copy of the license at http www apache org licenses license 2 0 unless required by
        applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without
        warranties or conditions of any kind either express or implied""",
    "apache-2:text": """apache license version 2 0 january 2004 http www apache org licenses terms and conditions for use
        reproduction and distribution 1 definitions license shall mean the terms and conditions for use reproduction and
        distribution as defined by sections 1 through 9 of this document""",
    "gpl-3:header": """this program is free software you can redistribute it and or modify it under the terms of the gnu general
        public license as published by the free software foundation either version 3 of the license or at your option any later
        version""",
    "gpl-3:text": """gnu general public license version 3 29 june 2007 copyright c 2007 free software foundation inc everyone is
        permitted to copy and distribute verbatim copies of this license document but changing it is not allowed""",
    "mpl-2:text": """mozilla public license version 2 0 1 definitions 1 1 contributor means each individual or legal entity that
        creates contributes to the creation of or owns covered software""",
    "mit:spdx": "spdx license identifier mit",
    "apache-2:spdx": "spdx license identifier apache 2 0",
    "cc-by-nc:spdx": "spdx license identifier cc by nc 4 0",
    "gpl-3:spdx": "spdx license identifier gpl 3 0",
    "mpl-2:spdx": "spdx license identifier mpl 2 0",
    "bsd:spdx": "spdx license identifier bsd clause",
}


def _version(name: str, number: int) -> str:
    """``name`` with ``number`` as its version: the first number behind it, or one in front with "of the"."""
    return (rf"{name} (?:(?!v?\d )\S+ ){{0,20}}(?:v?\d (?:\d )?or (?:version )?)?v?{number}"
            rf"|v?{number} (?:0 )?of the {name}")


# How a notice names its licence, as a pattern over lower-case words with single spaces.
# Other licences share the rest of the wording, so a block without the name is no such notice. A template without an
# entry of its own takes that of its label; an empty one asks for nothing.
NAMES = {
    "mit": r"under (?:(?!licen)\S+ ){0,6}mit|mit (?:\S+ )?licen[cs]e|under (?:the )?licen[cs]e mit",
    "apache-2": _version("apache", 2),
    "cc-by-nc": "(?:cc|by|sa) nc",
    "gpl-3": _version("gnu (?!lesser|library|affero|free)\\S+", 3),
    "mpl-2": _version("mozilla", 2),
    "bsd": "redistribution and use in source",
    "mit:text": "", "bsd:text": "",
    "mit:spdx": "identifier mit", "apache-2:spdx": "identifier apache 2", "cc-by-nc:spdx": "identifier cc by nc",
    "gpl-3:spdx": "identifier gpl 3", "mpl-2:spdx": "identifier mpl 2", "bsd:spdx": r"identifier bsd \d",
}


def words_of(text: Column) -> Column:
    """Lower-case words: runs of digits, letters and all characters beyond ASCII."""
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), NO_WORD), "")


def _let(value: Column, body) -> Column:
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def phrase_places(words: Column, phrases: dict[str, str]) -> Column:
    """``label`` and ``at`` (word index from 0) for every place where a phrase stands."""
    def places(label: str, phrase: list[str]) -> Column:
        def found(w: Column) -> Column:
            starts = F.filter(F.transform(w, lambda x, i: F.when(
                (x == phrase[0]) & (F.slice(w, i + 1, F.lit(len(phrase))) == _strings(phrase)), i)),
                lambda i: i.isNotNull())
            return F.transform(starts, lambda i: F.struct(F.lit(label).alias("label"), i.cast("long").alias("at")))
        # The rarest test first: most texts lack the phrase's words.
        return F.when(F.forall(_strings(phrase), lambda p: F.array_contains(words, p)), found(words)).otherwise(
            F.array().cast("array<struct<label:string,at:bigint>>"))

    return F.concat(*[places(label, phrase.split()) for label, phrase in phrases.items()])


def text_blocks(words: Column, step: int) -> Column:
    """Windows of ``2 * step`` words, one from every ``step``-th word on."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(step)),
                       lambda start: F.slice(words, start, F.lit(2 * step)))


def step_of(template: str) -> int:
    """The step whose blocks hold the template."""
    return next((step for step in STEPS if len(template.split()) <= step), STEPS[-1])


def named_in(words: Column, keys: list[str], names: dict[str, str]) -> Column:
    """The templates whose licence is named in ``words``, or that need no name."""
    patterns = {key: names.get(key, names.get(key.partition(":")[0], "")) for key in keys}
    return _let(F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")), lambda line: F.array_compact(F.array(*[
        F.when(line.rlike(f" (?:{pattern}) "), F.lit(key)) if pattern else F.lit(key) for key, pattern in patterns.items()])))


def rarest_first(words_in_docs: DataFrame, vocabulary: list[str]) -> list[str]:
    """``vocabulary`` in the order of the join; ``words_in_docs`` has one word of it per row."""
    counts = {row["word"]: row["count"] for row in words_in_docs.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def template_index(order: list[str], templates: dict[str, str], threshold: float) -> list[tuple]:
    """``template, words (in the given order), needed`` for each template."""
    return [(label, sorted(set(text.split()), key=order.index),
             ceil(threshold * len(set(text.split())) - 1e-9)) for label, text in templates.items()]


def shared_at_most(block_size: Column, block_at: Column, template_size: Column, template_at: Column) -> Column:
    """How many words a block and a template can share if the first one they share, in order, is at these places."""
    return F.least(block_size - block_at, template_size - template_at)


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  threshold: float = 0.8, names: dict[str, str] = NAMES) -> DataFrame:
    """One row per input row: its phrases, the labels of its notices, and the best containment.

    Columns: ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score``. ``score`` is 1 where a phrase stands. Null and empty
    texts have no words and no labels. Ids may be null or repeat; every row
    is judged by its own text. An empty table gives an empty result.

    A block only counts as a notice if it also has the template's pattern in
    ``names``; templates without a pattern need none.
    """
    vocabulary = sorted({w for text in templates.values() for w in text.split()})
    rows = docs.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"))
    order = rarest_first(
        rows.select(F.explode(F.array_intersect(words_of(F.col("text")), _strings(vocabulary))).alias("word")), vocabulary)
    index = template_index(order, templates, threshold)
    prefix = sorted({w for _, words, needed in index for w in words[: len(words) - needed + 1]})
    fewest = min(needed for _, _, needed in index)

    def blocks(words: Column, step: int) -> Column:
        """The windows of one step that may hold a template of that step."""
        fitting = [key for key, template in templates.items() if step_of(template) == step]
        windows = F.transform(text_blocks(words, step), lambda b: F.struct(
            F.array_intersect(_strings(order), b).alias("words"), b.alias("block")))
        likely = F.filter(windows, lambda b: (F.size(b["words"]) >= fewest) & F.arrays_overlap(b["words"], _strings(prefix)))
        return F.transform(likely, lambda b: F.struct(b["words"].alias("words"), named_in(b["block"], fitting, names).alias("named")))

    def may_hold(words: Column) -> Column:
        """Whether the whole text has enough words of any template; most texts stop here."""
        return _let(F.array_intersect(words, _strings(vocabulary)), lambda v: reduce(Column.__or__, [
            F.size(F.array_intersect(v, _strings(template))) >= needed for _, template, needed in index]))

    found = _let(words_of(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), phrase_places(w, phrases).alias("base"),
        F.when(may_hold(w), F.concat(*[blocks(w, step) for step in STEPS])).otherwise(F.array().cast("array<struct<words:array<string>,named:array<string>>>")).alias("blocks")))
    scanned = saved(rows.select("doc_id", found.alias("f"))
                    .select("doc_id", "f.*", F.xxhash64("doc_id", "f.blocks").alias("row_key")))

    # The join: blocks meet templates over the words in the templates' prefixes.
    spark = docs.sparkSession
    index_rows = [(key, words, needed, at, word) for key, words, needed in index
                  for at, word in enumerate(words[: len(words) - needed + 1])]
    index_table = spark.createDataFrame(
        index_rows, "key string, template array<string>, needed int, at int, word string")
    notices = (scanned.select("row_key", F.inline("blocks")).distinct()
               .select("row_key", "named", F.col("words").alias("block"), F.posexplode("words").alias("block_at", "word"))
               .join(F.broadcast(index_table), "word").where(F.array_contains("named", F.col("key")))
               .where(shared_at_most(F.size("block"), F.col("block_at"), F.size("template"), F.col("at")) >= F.col("needed"))
               .select("row_key", F.substring_index("key", ":", 1).alias("label"), (F.size(F.array_intersect("block", "template")) / F.size("template"))
                       .alias("share"), "needed", F.size("template").alias("size"))
               .where(F.round(F.col("share") * F.col("size")) >= F.col("needed"))
               .groupBy("row_key").agg(F.collect_set("label").alias("notices"), F.max("share").alias("share")))
    starts, base = F.transform("base", lambda b: b["at"]), F.array_distinct(F.transform("base", lambda b: b["label"]))
    both = F.array_union(base, F.coalesce("notices", _strings([])))
    return scanned.join(notices, "row_key", "left").select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(both), ",").alias("labels"),
        F.when(F.size("base") > 0, F.lit(1.0)).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def documents_license_scan(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in the whole ``documents`` table."""
    return scan_licenses(read_corpus(spark, base))
