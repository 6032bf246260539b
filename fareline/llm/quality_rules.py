"""Rule-based quality filter: a threshold table compiled into one projection.

Every metric is a built-in column expression over the words and lines of a text,
so the whole filter runs inside the JVM, needs no shuffle and reads each text once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is for on that with as by it be are this or an at from "
    "der die das und den von zu mit ist im des nicht ein eine auf für dem auch als "
    "le la les de du et en un une que qui dans par pour est au sur "
    "el los las y del se por con para una su al lo como es"
).split()


@dataclass(frozen=True)
class Rule:
    """A text fails when ``metric`` lies outside ``[low, high]``; None leaves a side open."""

    metric: str
    low: float | None = None
    high: float | None = None


#: Loose bounds: prose, lists and tables in any of the four languages pass.
DEFAULT_RULES = (
    Rule("n_words", low=50),
    Rule("mean_word_length", low=2, high=14),
    Rule("symbol_ratio", high=0.25),
    Rule("stop_word_ratio", low=0.02),
    Rule("duplicate_line_ratio", high=0.5),
    Rule("repeated_word_ratio", high=0.5),
)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def with_text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``quality``, a struct of counts over the whole text, to each row.

    n_words, word_chars (code points in words), n_symbols, n_stop_words, n_lines
    (lines with a word), n_dup_lines (lines with a word that equal an earlier line)
    and n_repeat_words (words inside a three-word window that occurs twice or more).
    A null or empty text has zero everywhere.  Windows are compared by a 64-bit hash.
    Rows and all other columns stay as they are.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.length(F.regexp_replace(x, WHITE_SPACE, "")) > 0)
    split = docs.select("*", F.struct(_words(whole).alias("w"), lines.alias("l"), F.regexp_count(
        whole, F.lit(SYMBOLS)).alias("symbols")).alias("_text_parts"))
    w = F.col("_text_parts.w")
    starts = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(
        F.array().cast("array<int>"))
    windows = F.sort_array(F.transform(starts, lambda i: F.struct(
        F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))))
    sorted_windows = split.withColumn("_text_windows", windows)
    s = F.col("_text_windows")
    again = F.filter(s, lambda x, i: F.coalesce(x["h"] == F.get(s, i - 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False)))
    covered = F.array_distinct(F.flatten(F.transform(
        again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    stop = F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))
    line = F.col("_text_parts.l")
    counts = F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.col("_text_parts.symbols").cast("long").alias("n_symbols"),
        F.size(stop).cast("long").alias("n_stop_words"),
        F.size(line).cast("long").alias("n_lines"),
        (F.size(line) - F.size(F.array_distinct(line))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"))
    return sorted_windows.withColumn("quality", counts).drop("_text_parts", "_text_windows")


def metrics(quality: Column) -> dict[str, Column]:
    """The ratios that rules may bound, by name; each is 0 where its divisor is 0."""
    def ratio(a: str, b: str) -> Column:
        return F.when(quality[b] > 0, quality[a] / quality[b]).otherwise(F.lit(0.0))

    return {
        "n_words": quality["n_words"],
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbol_ratio": ratio("n_symbols", "word_chars"),
        "stop_word_ratio": ratio("n_stop_words", "n_words"),
        "duplicate_line_ratio": ratio("n_dup_lines", "n_lines"),
        "repeated_word_ratio": ratio("n_repeat_words", "n_words"),
    }


def failed_rules(quality: Column, rules: tuple[Rule, ...] = DEFAULT_RULES) -> Column:
    """Names of the metrics out of bounds, in the table's order."""
    known, checks = metrics(quality), []
    for rule in rules:
        value, outside = known[rule.metric], F.lit(False)
        if rule.low is not None:
            outside = outside | (value < rule.low)
        if rule.high is not None:
            outside = outside | (value > rule.high)
        checks.append(F.when(outside, F.lit(rule.metric)))
    return F.array_compact(F.array(*checks))


def rate_quality(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES,
                 text: str = "text") -> DataFrame:
    """Adds ``quality`` (the counts), ``failed`` (names of failed rules) and ``kept``.

    Columns named quality, failed or kept are replaced.  An empty table stays empty.
    """
    counted = with_text_counts(docs, text).withColumn("failed", failed_rules(F.col("quality"), rules))
    return counted.withColumn("kept", F.size("failed") == 0)
