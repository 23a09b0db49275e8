"""Rule-based quality filter: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "[ \\t-\\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# The most frequent function words of English, Spanish, French and German.
STOP_WORDS = (
    "the of and to in is that for it as was with be by on are this "
    "de la que el en y a los del se las por un para con no una su "
    "le les et des est une du dans qui pour au sur "
    "der die und den von zu das mit sich auf ist im nicht ein eine"
).split()

# (ratio, lowest allowed, highest allowed); None is no bound.
THRESHOLDS = (
    ("mean_word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.25),
    ("stop_word_share", 0.01, None),
    ("duplicate_line_share", None, 0.5),
    ("shouted_line_share", None, 0.5),
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, not once for each element that refers to it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of WINDOW words that occur twice or more."""
    def covered(places: Column) -> Column:
        reach = F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeats(windows: Column) -> Column:
        same = lambda w, i, step: F.coalesce(F.get(windows, i + step)["h"] == w["h"], F.lit(False))
        hit = F.filter(windows, lambda w, i: same(w, i, -1) | same(w, i, 1))
        return _let(F.sort_array(F.transform(hit, lambda w: w["p"])), covered)

    def of(words: Column) -> Column:
        at = F.sequence(F.lit(1), F.size(words) - WINDOW + 1)
        windows = F.transform(at, lambda p: F.struct(F.xxhash64(F.slice(words, p, WINDOW)).alias("h"), p.alias("p")))
        return F.when(F.size(words) > WINDOW, _let(F.sort_array(windows), repeats)).otherwise(F.lit(0).cast("long"))

    return _let(words, of)


def _verdict(thresholds) -> Column:
    checks = [F.col(name) >= low for name, low, _ in thresholds if low is not None]
    checks += [F.col(name) <= high for name, _, high in thresholds if high is not None]
    return reduce(lambda a, b: a & b, checks, F.lit(True))


def quality_rules(docs: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text) with its counts, ratios, base_failed and kept.

    Words are split at ASCII white space.  A text fails outright if it has fewer than 10 words or if more than a fifth
    of them lie in repeated five-word windows; else the thresholds decide.  A null text counts as empty, so it fails.
    Repeated rows are judged alike, further columns are ignored, and an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    parts = docs.select("doc_id", text.alias("text"), F.split(text, SPACE).alias("parts"), F.split(text, "\n").alias("lines"))
    words = F.filter("parts", lambda w: w != "")
    lines = F.filter("lines", lambda line: line.rlike("[^ \\t-\\r]"))
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    n_lines = F.size(lines)
    count = lambda c: c.cast("long")
    counts = parts.select(
        "doc_id",
        count(F.size(words)).alias("n_words"),
        count(F.length(F.translate("text", " \t\n\x0b\f\r", ""))).alias("word_chars"),
        count(F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).alias("n_symbols"),
        count(n_lines - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        _repeated_words(words).alias("n_repeat_words"),
        count(n_lines).alias("n_lines"),
        count(F.size(F.filter("lines", lambda x: x.rlike("\\p{Lu}") & ~x.rlike("\\p{Ll}")))).alias("n_shouted_lines"),
        count(F.size(F.filter("parts", lambda w: F.array_contains(stop, F.regexp_replace(F.lower(w), "[^\\p{L}]", ""))))).alias("n_stop_words"),
    )
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    ratios = counts.select(
        "*",
        share("word_chars", "n_words").alias("mean_word_length"),
        share("n_symbols", "n_words").alias("symbols_per_word"),
        share("n_stop_words", "n_words").alias("stop_word_share"),
        share("n_dup_lines", "n_lines").alias("duplicate_line_share"),
        share("n_shouted_lines", "n_lines").alias("shouted_line_share"),
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return ratios.withColumn("base_failed", failed).withColumn("kept", ~failed & _verdict(thresholds))
