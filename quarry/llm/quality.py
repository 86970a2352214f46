"""Quality rules: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import load_table

# White space that separates words: space, and tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORD_CHAR = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"

# Very frequent function words of English, French, German and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "was", "with", "it", "as", "on", "by", "be",
    "de", "la", "le", "et", "les", "des", "en", "un", "une", "que", "est", "pour", "dans", "du", "qui",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "ist", "ein", "eine", "nicht", "auf",
    "el", "y", "los", "del", "se", "las", "por", "con", "no", "para", "una",
]


class Rule(NamedTuple):
    """A document passes if ``low <= value <= high``; a bound of None is open."""

    name: str
    value: str
    low: float | None
    high: float | None


# ``value`` is a SQL expression over the columns of :func:`measure`.
RULES = [
    Rule("length", "n_words", 50, None),
    Rule("mean_word_length", "word_chars / n_words", 2, 15),
    Rule("symbols", "n_symbols / n_words", None, 0.25),
    Rule("stop_words", "n_stop_words / n_words", 0.02, None),
    Rule("repeated_lines", "n_dup_lines / n_lines", None, 0.4),
    Rule("repeated_words", "n_repeat_words / n_words", None, 0.5),
]


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Columns ``row`` (the input row as a struct, so no name can clash) and, as bigint,
    ``n_words, word_chars, n_symbols, n_stop_words, n_lines, n_dup_lines, n_repeat_words``.

    ``n_lines`` counts lines that hold a word, ``n_dup_lines`` those equal to an earlier
    one, ``n_repeat_words`` the words inside 3-word windows that occur twice or more in the
    text.  A null or empty text has zeros throughout.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = df.select(
        F.struct("*").alias("row"),
        body.alias("body"),
        F.array_remove(F.split(body, SPACES), "").alias("words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD_CHAR)).alias("lines"),
    )
    n = F.size("words")

    def window(word: Column, i: Column) -> Column:
        words = F.col("words")
        return F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("key"), i.alias("at"))

    counted = split.select(
        "row",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("body", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        # Equal windows become neighbours.
        F.sort_array(F.transform(F.slice("words", F.lit(1), F.greatest(n - 2, F.lit(0))), window)).alias("windows"),
    )

    def repeated(w: Column, i: Column) -> Column:
        windows = F.col("windows")
        same_as = lambda other: F.coalesce(F.get(windows, other)["key"] == w["key"], F.lit(False))
        return same_as(i + 1) | same_as(i - 1)

    covered = F.flatten(F.transform(F.filter("windows", repeated), lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))
    return counted.withColumn("n_repeat_words", F.size(F.array_distinct(covered)).cast("long")).drop("windows")


def passes(rules: list[Rule]) -> Column:
    """All rules as one boolean expression; a ratio over zero words fails."""
    tests = [f"coalesce(try_divide({r.value.replace(' / ', ', ')}), -1)" if " / " in r.value else r.value for r in rules]
    verdict = F.lit(True)
    for rule, value in zip(rules, map(F.expr, tests)):
        verdict = verdict & (value >= (rule.low if rule.low is not None else 0))
        if rule.high is not None:
            verdict = verdict & (value <= rule.high)
    return verdict


def keep_good(df: DataFrame, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """The rows of ``df`` whose text passes every rule, with the same columns.

    A row is put out by a generator, not let through by a filter: the optimizer would move a
    filter below the measures and work them out again for every mention.
    """
    return measure(df, text).select(F.inline(F.when(passes(rules), F.array("row"))))


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document.

    ``base_failed``: under 50 words, or more than half of the words repeated.  ``kept``:
    passes every rule of :data:`RULES`; never true where ``base_failed`` is.
    """
    docs = load_table(spark, folder, "documents", spread_narrow=True).select("doc_id", "text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measure(docs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & passes(RULES)).alias("kept"),
    )
