"""Report tables behind the dashboard: share, accuracy distribution and trend.

Report inputs are marts with one row per user-language pair or per date and
language.  Per-language outputs have at most ``#lookup rows + 1`` rows (all
unnamed codes share the NULL name), which bounds every broadcast and every
single-partition ordering window used here.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordlake.functions import date_label, null_if_zero, percent_label, rate_label, thousands_label
from wordlake.operators.joins import ns_join
from wordlake.operators.ranking import deviation, percent_rank_values, quantile, ranked_values

LANG = "learning_language"
QUARTILES = {"q1_acc": 0.25, "median_acc": 0.5, "q3_acc": 0.75}


def users_by_language(pairs: DataFrame) -> DataFrame:
    """Distinct non-NULL users per language name (NULL name one row)."""
    return pairs.groupBy(LANG).agg(F.count_distinct("user_id").alias("users"))


def language_share(counts: DataFrame) -> DataFrame:
    """Users, total over languages (user-language pairs) and fraction, ordered by users."""
    total = F.sum("users").over(Window.partitionBy()).cast("double")
    order = Window.orderBy(F.desc("users"), F.asc_nulls_first(LANG))
    return counts.select(
        F.row_number().over(order).alias("position"),
        LANG,
        "users",
        total.alias("total_users"),
    ).select(
        "position",
        LANG,
        "users",
        "total_users",
        F.when(F.col("total_users") > 0, F.col("users") / F.col("total_users")).otherwise(F.lit(0.0)).alias(
            "percent_of_total"
        ),
    )


def language_domain(pairs: DataFrame) -> DataFrame:
    """Language names by distinct users, descending; ties by name, NULL first."""
    order = Window.orderBy(F.desc("users"), F.asc_nulls_first(LANG))
    return users_by_language(pairs).select(F.row_number().over(order).alias("position"), LANG)


def accuracy_samples(pairs: DataFrame) -> DataFrame:
    """Every pair's accuracy where defined; equal rows stay separate."""
    return pairs.where(F.col("overall_accuracy").isNotNull()).select(LANG, "overall_accuracy")


def accuracy_summary(samples: DataFrame) -> DataFrame:
    """Five-number summary per language with type-7 quartiles."""
    value = "overall_accuracy"
    return ranked_values(samples, [LANG], value).groupBy(LANG).agg(
        F.max("n").alias("samples"),
        F.min(value).alias("min_acc"),
        *[quantile(value, p).alias(name) for name, p in QUARTILES.items()],
        F.max(value).alias("max_acc"),
    )


def median_accuracy(samples: DataFrame) -> DataFrame:
    """Exact median per named language (the NULL name is left out)."""
    named = samples.where(F.col(LANG).isNotNull())
    return ranked_values(named, [LANG], "overall_accuracy").groupBy(LANG).agg(quantile("overall_accuracy", 0.5).alias("median_acc"))


def languages_by_median(medians: DataFrame) -> DataFrame:
    order = Window.orderBy(F.desc("median_acc"), F.asc(LANG))
    return medians.select(F.row_number().over(order).alias("position"), LANG, "median_acc")


def density_bandwidths(samples: DataFrame) -> DataFrame:
    """Per language: n and the normal-reference bandwidth h = 1.06 s n^(-1/5).

    s = min(sample sd, IQR / 1.34); when that is 0 or undefined, the first
    non-zero of sd, |q1| and 1.
    """
    value = "overall_accuracy"
    st = ranked_values(samples, [LANG], value).groupBy(LANG).agg(
        F.max("n").alias("n"), quantile(value, 0.25).alias("q1"), quantile(value, 0.75).alias("q3"), deviation(value).alias("sd")
    )
    s = F.least(F.col("sd"), (F.col("q3") - F.col("q1")) / F.lit(1.34))
    s = F.coalesce(null_if_zero(s), null_if_zero("sd"), null_if_zero(F.abs("q1")), F.lit(1.0))
    return st.select(LANG, "n", (F.lit(1.06) * s * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("bandwidth"))


def accuracy_density(samples: DataFrame, lo: float = 0.0, hi: float = 1.0, steps: int = 200) -> DataFrame:
    """Gaussian kernel density per language on ``steps + 1`` grid points over [lo, hi].

    Equal values are collapsed into weights first; each weighted value is then
    paired with the grid and the kernel sums are aggregated partially before
    the shuffle, so cost is ``#distinct values x #grid points`` spread over
    all tasks.
    """
    weights = samples.groupBy(LANG, "overall_accuracy").agg(F.count(F.lit(1)).alias("w"))
    bw = density_bandwidths(samples)
    grid = F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("grid_index")
    x = F.lit(float(lo)) + F.lit(float(hi - lo)) * F.col("grid_index") / F.lit(float(steps))
    z = (x - F.col("overall_accuracy")) / F.col("bandwidth")
    kernel = F.col("w") * F.exp(F.lit(-0.5) * z * z)
    pts = ns_join(weights, F.broadcast(bw), [LANG]).select(LANG, "overall_accuracy", "w", "n", "bandwidth", grid)
    sums = pts.groupBy(LANG, "grid_index", "n", "bandwidth").agg(F.sum(kernel).alias("_k"))
    norm = F.col("n") * F.col("bandwidth") * F.lit(math.sqrt(2.0 * math.pi))
    return sums.select(
        LANG,
        F.col("grid_index").cast("int").alias("grid_index"),
        (F.lit(float(lo)) + F.lit(float(hi - lo)) * F.col("grid_index") / F.lit(float(steps))).alias(
            "overall_accuracy"
        ),
        (F.col("_k") / norm).alias("density"),
        "bandwidth",
    )


def accuracy_violin_rows(density: DataFrame, summary: DataFrame) -> DataFrame:
    """Mirrored curve rows plus one summary row per language at density zero."""
    null_d = F.lit(None).cast("double")
    curve = density.select(
        F.lit("curve").alias("kind"),
        LANG,
        "overall_accuracy",
        "density",
        (F.lit(0.0) - F.col("density")).alias("negative_density"),
        *[null_d.alias(c) for c in ["min_acc", "q1_acc", "median_acc", "q3_acc", "max_acc"]],
    )
    summ = summary.select(
        F.lit("summary").alias("kind"),
        LANG,
        null_d.alias("overall_accuracy"),
        F.lit(0.0).alias("density"),
        F.lit(0.0).alias("negative_density"),
        "min_acc",
        "q1_acc",
        "median_acc",
        "q3_acc",
        "max_acc",
    )
    return curve.unionByName(summ)


def distinct_languages(pairs: DataFrame) -> DataFrame:
    """Distinct language names, byte-wise ascending with NULL first."""
    langs = pairs.select(LANG).distinct()
    return langs.select(F.row_number().over(Window.orderBy(F.asc_nulls_first(LANG))).alias("position"), LANG)


def accuracy_histogram(samples: DataFrame, bins: int = 20) -> DataFrame:
    """Counts of pair accuracy per language in ``bins`` equal bins over [0, 1]."""
    b = F.least(F.greatest(F.floor(F.col("overall_accuracy") * F.lit(bins)), F.lit(0)), F.lit(bins - 1)).cast("int")
    return (
        samples.select(LANG, b.alias("bin"))
        .groupBy(LANG, "bin")
        .agg(F.count(F.lit(1)).alias("pairs"))
        .select(LANG, "bin", (F.col("bin") / F.lit(float(bins))).alias("bin_low"), "pairs")
    )


def user_accuracy_percentile(pairs: DataFrame) -> DataFrame:
    """Each pair's percent rank of accuracy within its language (ties share the lowest rank)."""
    defined = pairs.where(F.col("overall_accuracy").isNotNull()).select("user_id", LANG, "overall_accuracy")
    ranks = percent_rank_values(defined, [LANG], "overall_accuracy")
    return ns_join(defined, ranks, [LANG, "overall_accuracy"]).select(
        "user_id", LANG, "overall_accuracy", "percentile"
    )


def daily_practices_per_user(daily: DataFrame) -> DataFrame:
    """Word-practice rows per active user, rounded half away from zero to 2 places.

    Computed in integers, floor((200p + u) / 2u) / 100, so ties such as
    201/200 round up exactly instead of depending on binary doubles.
    """
    u = F.col("active_users")
    rounded = F.when(u > 0, F.expr("(200 * practices_completed + active_users) div (2 * active_users)") / F.lit(100.0))
    return daily.select(LANG, "event_dt", rounded.alias("practices_per_user"))


def practice_trend(rates: DataFrame, domain: DataFrame) -> DataFrame:
    """Daily rates limited to the language domain (NULL matches NULL), ordered by language then date."""
    dom = domain.select(LANG).distinct()
    kept = rates.join(F.broadcast(dom.withColumnRenamed(LANG, "_d")), F.col(LANG).eqNullSafe(F.col("_d")), "left_semi")
    order = Window.orderBy(F.asc_nulls_first(LANG), F.asc_nulls_first("event_dt"))
    return kept.select(
        F.row_number().over(order).cast("long").alias("position"), LANG, "event_dt", "practices_per_user"
    )


def share_report_labels(share: DataFrame) -> DataFrame:
    return share.select(
        "*",
        percent_label("percent_of_total").alias("percent_label"),
        thousands_label("users").alias("users_label"),
        F.coalesce(F.col(LANG), F.lit("(unknown)")).alias("language_label"),
    )


def practice_trend_labels(trend: DataFrame) -> DataFrame:
    return trend.select(
        "*",
        date_label("event_dt").alias("date_label"),
        F.col("event_dt").cast("timestamp_ntz").alias("event_midnight"),
        rate_label("practices_per_user").alias("rate_label"),
    )


def languages_per_user_distribution(users: DataFrame) -> DataFrame:
    """How many users study 0, 1, 2, ... named languages, with their share."""
    counts = users.groupBy("cnt_learning_languages").agg(F.count(F.lit(1)).alias("users"))
    total = F.sum("users").over(Window.partitionBy())
    return counts.select("cnt_learning_languages", "users", (F.col("users") / total).cast("double").alias("share"))
