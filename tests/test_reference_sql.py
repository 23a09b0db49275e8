"""Each job against reference SQL run by DuckDB over the same tables."""

import pytest

from tests.helpers import duck, same_rows
from wordlake.plans import activity, loads, marts, quality, reports
from wordlake.plans import oracle_sql as sql

CASES = [
    (marts.language_lookup_join, sql.LANGUAGE_LOOKUP_JOIN_SQL),
    (marts.daily_language_activity, sql.DAILY_LANGUAGE_ACTIVITY_SQL),
    (marts.lexeme_history, sql.LEXEME_HISTORY_SQL),
    (marts.user_language_totals, sql.USER_LANGUAGE_TOTALS_SQL),
    (marts.user_learning_language, sql.USER_LEARNING_LANGUAGE_SQL),
    (marts.user_summary, sql.USER_SUMMARY_SQL),
    (reports.users_by_language, sql.USERS_BY_LANGUAGE_SQL),
    (reports.language_share, sql.LANGUAGE_SHARE_SQL),
    (reports.language_domain, sql.LANGUAGE_DOMAIN_SQL),
    (reports.accuracy_samples, sql.ACCURACY_SAMPLES_SQL),
    (reports.median_accuracy, sql.MEDIAN_ACCURACY_SQL),
    (reports.languages_by_median, sql.LANGUAGES_BY_MEDIAN_SQL),
    (reports.accuracy_summary, sql.ACCURACY_SUMMARY_SQL),
    (reports.accuracy_density, sql.ACCURACY_DENSITY_SQL),
    (reports.distinct_languages, sql.DISTINCT_LANGUAGES_SQL),
    (reports.accuracy_histogram, sql.ACCURACY_HISTOGRAM_SQL),
    (reports.user_accuracy_percentile, sql.USER_ACCURACY_PERCENTILE_SQL),
    (reports.daily_practices_per_user, sql.DAILY_PRACTICES_PER_USER_SQL),
    (reports.practice_trend, sql.PRACTICE_TREND_SQL),
    (reports.languages_per_user_distribution, sql.LANGUAGES_PER_USER_DISTRIBUTION_SQL),
    (activity.practices_by_time_of_day, sql.PRACTICES_BY_TIME_OF_DAY_SQL),
    (activity.lesson_rollup, sql.LESSON_ROLLUP_SQL),
    (activity.practice_sessions, sql.PRACTICE_SESSIONS_SQL),
    (activity.practice_streaks, sql.PRACTICE_STREAKS_SQL),
    (activity.daily_retention_cohorts, sql.DAILY_RETENTION_COHORTS_SQL),
    (activity.rolling_weekly_active_users, sql.ROLLING_WEEKLY_ACTIVE_USERS_SQL),
    (activity.interface_language_matrix, sql.INTERFACE_LANGUAGE_MATRIX_SQL),
    (activity.daily_session_accuracy, sql.DAILY_SESSION_ACCURACY_SQL),
    (activity.user_vocabulary_size, sql.USER_VOCABULARY_SIZE_SQL),
    (activity.top_users_by_practices, sql.TOP_USERS_BY_PRACTICES_SQL),
    (activity.lexeme_difficulty, sql.LEXEME_DIFFICULTY_SQL),
    (activity.hardest_lexemes_top20, sql.HARDEST_LEXEMES_TOP20_SQL),
    (activity.forgetting_curve, sql.FORGETTING_CURVE_SQL),
    (quality.check_not_null, sql.CHECK_NOT_NULL_SQL),
    (quality.check_unique, sql.CHECK_UNIQUE_SQL),
    (quality.quality_gate, sql.QUALITY_GATE_SQL),
    (quality.trace_consistency_checks, sql.TRACE_CONSISTENCY_CHECKS_SQL),
    (quality.duplicate_trace_groups, sql.DUPLICATE_TRACE_GROUPS_SQL),
    (quality.dominant_users, sql.DOMINANT_USERS_SQL),
    (quality.table_freshness, sql.TABLE_FRESHNESS_SQL),
    (quality.manifest_file_ids, sql.MANIFEST_FILE_IDS_SQL),
    (loads.load_language_codes, sql.LOAD_LANGUAGE_CODES_SQL),
    (loads.land_raw_once, sql.LAND_RAW_ONCE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,ref", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, job, ref):
    tables = f"{data_root}/{scale}"
    same_rows(job(spark, tables), duck(tables), ref)


def test_marts_build_counts(spark, tiny):
    same_rows(loads.build_marts(spark, tiny), duck(tiny), sql.BUILD_MARTS_SQL)
