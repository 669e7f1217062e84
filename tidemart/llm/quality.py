"""Rule-based text quality: a threshold table compiled into one Spark projection.

Every measure is a built-in expression over the row's own text, so scoring a
corpus is one scan without shuffle and without user functions.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .corpus import SPACE_RUN, SPACES, read_corpus, whole_text

SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words; a window found twice marks its words as repeated

# Frequent function words of these languages; texts in others are not judged by them.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = """
the of and to in is that it as for with was on be by at are this from or an
der die das und ist in zu den von mit nicht ein eine des auf für im dem sich
le la les de des et un une du en est que qui dans pour par au sur pas
el los las y que en un una por con para del se es no su al
""".split()


class Rule(NamedTuple):
    """A row fails the rule when ``measure`` is below ``least`` or above ``most``; a null measure passes."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


# The thresholds in use; measures are columns of ``text_measures`` or expressions over them.
RULES = (
    Rule("too_short", "n_words", least=20),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", most=0.3),
    Rule("word_length", "try_divide(word_chars, n_words)", least=2, most=16),
    Rule("symbols", "try_divide(n_symbols, n_words)", most=0.1),
    Rule("few_stop_words", "try_divide(n_stop_words, n_words)", least=0.01),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", most=0.5),
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words inside windows that occur at least twice in the array ``words``.

    Windows are compared by 64-bit hash. Most texts have no window twice and
    stop after one pass; the others sort their windows, so the work stays
    near linear for texts of any length.
    """
    def covered(starts: Column) -> Column:
        # Sorted window starts: each adds what the next one does not cover again.
        steps = F.zip_with(F.slice(starts, F.lit(1), F.size(starts) - 1), F.slice(starts, F.lit(2), F.size(starts)),
                           lambda a, b: F.least(b - a, F.lit(window)))
        return F.aggregate(steps, F.lit(window).cast("long"), lambda total, step: total + step)

    def twice(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return _let(placed, lambda p: F.sort_array(F.array_distinct(F.flatten(F.zip_with(
            F.slice(p, F.lit(1), F.size(p) - 1), F.slice(p, F.lit(2), F.size(p)),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")))))))

    def within(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(1), F.size(w) - (window - 1)),
                             lambda i: F.xxhash64(F.slice(w, i, F.lit(window))))
        return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
                    .otherwise(_let(twice(h), covered)))

    return _let(words, lambda w: F.when(F.size(w) <= window, F.lit(0).cast("long")).otherwise(within(w)))


def has_stop_words(docs: DataFrame, language_column: str = "lang") -> Column:
    """Whether a row's language has a stop-word list; an unknown language has none."""
    known = language_column in docs.columns
    return F.coalesce(F.col(language_column).isin(*STOP_WORD_LANGUAGES), F.lit(False)) if known else F.lit(False)


def text_measures(text: Column, listed: Column, stop_words: tuple[str, ...] = tuple(STOP_WORDS)) -> Column:
    """One struct of counts for a text without nulls. Stop words count where ``listed``; elsewhere they are null."""
    words = F.array_remove(F.split(text, SPACE_RUN), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    known = sorted({*stop_words, *(w.capitalize() for w in stop_words)})
    by_words = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.when(listed, F.size(F.filter(w, lambda x: x.isin(known))).cast("long")).alias("n_stop_words"),
        repeated_words(w).alias("n_repeat_words")))
    by_lines = _let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return F.struct(by_words.alias("words"), by_lines.alias("lines"),
                    F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
                    _count_of(text, SYMBOLS).alias("n_symbols"))


def compile_rules(rules: tuple[Rule, ...]) -> Column:
    """The names of the rules that a row fails, in the table's order, as one expression."""
    def fails(rule: Rule) -> Column:
        value = F.expr(rule.measure)
        tests = [value < rule.least] if rule.least is not None else []
        tests += [value > rule.most] if rule.most is not None else []
        return F.when(reduce(Column.__or__, tests), F.lit(rule.name))

    return F.array_compact(F.array(*[fails(rule) for rule in rules]))


def quality_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures, failed rules and verdict of every row.

    ``base_failed`` marks texts of under 20 words or with over 30 % of their
    words repeated; ``kept`` also asks for every rule. Null and empty texts
    have no words and fail. Stop words are asked for only where column
    ``lang`` names a language with a list. Rows are judged one by one, so ids
    may be null or repeat, and an empty table gives an empty report.
    """
    report = (docs.select(F.col(id_column).alias("doc_id"), text_measures(whole_text(text_column), has_stop_words(docs)).alias("m"))
              .select("doc_id", "m.words.*", "m.lines.*", "m.word_chars", "m.n_symbols"))
    base = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    failed = compile_rules(rules)
    return report.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), (~base & (F.size(failed) == 0)).alias("kept"),
                         "n_lines", "n_stop_words", failed.alias("failed_rules"))


def passing(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns, in one pass over the table."""
    # A generated row keeps the optimizer from working out the measures again for each rule.
    once = docs.select(F.struct(*docs.columns).alias("row"), F.inline(F.array(text_measures(whole_text(text_column), has_stop_words(docs)))))
    measured = once.select("row", "words.*", "lines.*", "word_chars", "n_symbols")
    good = F.expr("n_words >= 20 and 100 * n_repeat_words <= 30 * n_words") & (F.size(compile_rules(rules)) == 0)
    return measured.where(good).select("row.*")


def documents_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures and verdicts over the whole ``documents`` table."""
    return quality_report(read_corpus(spark, base))
