"""Quality rules: a table of thresholds turned into one projection.

Every measure is a Spark SQL expression over the whole text, so judging a
document is one map step without user functions and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
_BLANK_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "a", "in", "is", "it", "for", "was", "on",
    "der", "die", "das", "und", "ist", "von", "den", "mit", "zu", "ein", "eine", "nicht",
    "le", "la", "les", "de", "et", "un", "une", "est", "que", "qui", "dans", "pour",
    "el", "los", "las", "en", "y", "es", "por", "con", "una", "para", "se",
)


@dataclass(frozen=True)
class Rule:
    """A document passes when low <= 100 * part / whole <= high; a bound of
    None is open. A whole of None stands for the plain number `part`."""

    name: str
    part: str
    whole: str | None = None
    low: float | None = None
    high: float | None = None


# Percentages, except for rules without a whole.
RULES = (
    Rule("too few words", "n_words", None, 50, None),
    Rule("odd word length", "word_chars", "n_words", 300, 1_200),
    Rule("many symbols", "n_symbols", "n_words", None, 50),
    Rule("few stop words", "n_stop_words", "n_words", 5, None),
    Rule("repeated lines", "n_dup_lines", "n_lines", None, 50),
    Rule("repeated phrases", "n_repeat_words", "n_words", None, 50),
)


def let(value: Column, body) -> Column:
    """body(value), with value worked out once rather than at each use."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column, window: int = 3) -> Column:
    """Words that lie in a run of `window` words found twice or more.

    Runs are compared by 64-bit hashes. They are sorted with their positions, so
    the cost grows with n log n for a text of n words.
    """
    runs = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - window),
        lambda i: F.struct(F.xxhash64(*[h[i + k] for k in range(window)]).alias("h"), i.alias("i"))))

    def repeats(s: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
        found = F.filter(s, lambda x, j: same(x, j - 1) | same(x, j + 1))
        return F.array_sort(F.transform(found, lambda x: x["i"]))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, j: F.least(F.lit(window), F.coalesce(F.get(p, j + 1) - x, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    return F.when(F.size(words) < window, 0).otherwise(
        let(F.array_sort(runs), lambda s: let(repeats(s), covered))).cast("long")


def measures(text: Column) -> dict[str, Column]:
    """The measures of one text that rules can use; a null text counts as empty."""
    whole = F.coalesce(text, F.lit(""))
    out = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.translate(whole, _BLANK_CHARS, "")),
        "n_symbols": F.length(whole) - F.length(F.translate(whole, SYMBOLS, "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_window_words(F.col("words")),
        "n_stop_words": F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))),
    }
    return {name: c.cast("long").alias(name) for name, c in out.items()}


def passes(rules: Sequence[Rule]) -> Column:
    """True where every rule holds."""
    ok = F.lit(True)
    for r in rules:
        part, whole = (F.col(r.part), 1) if r.whole is None else (100 * F.col(r.part), F.col(r.whole))
        if r.low is not None:
            ok &= part >= r.low * whole
        if r.high is not None:
            ok &= part <= r.high * whole
    return ok


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, *, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """docs -> id, the measures, base_failed, kept.

    One row per row of docs, repeated rows included; other columns are left
    out. A null or empty text has no words and is not kept. base_failed marks
    texts of under 50 words or with over half of their words in repeated runs;
    kept needs that mark to be absent and every rule to hold.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    cut = docs.select(
        docs[id_col].alias("id"), text.alias("text"),
        F.filter(F.split(text, BLANKS), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, _BLANK_CHARS, "")) > 0).alias("lines"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (cut.select("id", *measures(F.col("text")).values())
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & passes(rules))
            .withColumnRenamed("id", id_col))
