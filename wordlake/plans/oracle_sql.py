"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant computes one job's result over the input tables registered as
views under their own names (``practice_traces``, ``language_codes``, ...).
The tests compare the Spark jobs with these statements.
"""

# Cohort rows with UTC event instant/date and the language name in place of the code.
_NAMED_COHORT = """
WITH staged AS (
  SELECT *,
         make_timestamp(timestamp * 1000000) AS event_ts,
         DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS event_dt
  FROM practice_traces WHERE ui_language = 'en'
),
named AS (
  SELECT s.* EXCLUDE (learning_language), l.language_desc AS learning_language,
         s.learning_language AS learning_language_cd
  FROM staged s LEFT JOIN language_codes l ON s.learning_language = l.language_cd
)"""

_PAIRS = _NAMED_COHORT + """,
lex AS (
  SELECT user_id, learning_language, lexeme_id, min(event_ts) AS first_activity_ts,
         max(event_ts) AS last_activity_ts, max(history_correct) AS lhc, max(history_seen) AS lhs
  FROM named GROUP BY ALL
),
tot AS (
  SELECT user_id, learning_language, min(first_activity_ts) AS first_activity_ts,
         max(last_activity_ts) AS last_activity_ts,
         CAST(sum(lhc) AS BIGINT) AS user_history_correct, CAST(sum(lhs) AS BIGINT) AS user_history_seen
  FROM lex GROUP BY ALL
),
pairs AS (
  SELECT user_id, learning_language, user_history_correct, user_history_seen,
         CASE WHEN user_history_seen > 0 THEN CAST(user_history_correct AS DOUBLE) / user_history_seen END
           AS overall_accuracy,
         first_activity_ts, last_activity_ts, CAST(1 AS BIGINT) AS total_practices
  FROM tot
),
samples AS (SELECT learning_language, overall_accuracy FROM pairs WHERE overall_accuracy IS NOT NULL),
daily AS (
  SELECT event_dt, learning_language, CAST(count(*) AS BIGINT) AS practices_completed,
         CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
         CAST(count(DISTINCT lexeme_id) AS BIGINT) AS unique_lexeme_practiced
  FROM named GROUP BY ALL
),
rates AS (
  SELECT learning_language, event_dt,
         ((200 * practices_completed + active_users) // (2 * NULLIF(active_users, 0))) / 100::DOUBLE
           AS practices_per_user
  FROM daily
),
domain AS (
  SELECT row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, learning_language ASC NULLS FIRST)
           AS position, learning_language
  FROM pairs GROUP BY learning_language
),
users_sum AS (
  SELECT user_id, min(first_activity_ts) AS first_activity_ts, max(last_activity_ts) AS last_activity_ts,
         CAST(sum(total_practices) AS BIGINT) AS total_practices,
         CAST(count(DISTINCT learning_language) AS BIGINT) AS cnt_learning_languages,
         CASE WHEN sum(user_history_seen) > 0
              THEN CAST(sum(user_history_correct) AS DOUBLE) / sum(user_history_seen) END AS overall_accuracy
  FROM pairs GROUP BY user_id
)"""

STAGED_ROW_COUNT_SQL = "SELECT count(*) AS n FROM practice_traces WHERE ui_language = 'en'"

LANGUAGE_LOOKUP_JOIN_SQL = _NAMED_COHORT + """
SELECT user_id, learning_language, lexeme_id, event_ts, event_dt, history_seen, history_correct FROM named"""

DAILY_LANGUAGE_ACTIVITY_SQL = _PAIRS + "\nSELECT * FROM daily"

LEXEME_HISTORY_SQL = _NAMED_COHORT + """
SELECT user_id, learning_language, lexeme_id, min(event_ts) AS first_activity_ts,
       max(event_ts) AS last_activity_ts, max(history_correct) AS lexeme_history_correct,
       max(history_seen) AS lexeme_history_seen
FROM named GROUP BY ALL"""

USER_LANGUAGE_TOTALS_SQL = _PAIRS + "\nSELECT * FROM tot"

USER_LEARNING_LANGUAGE_SQL = _PAIRS + "\nSELECT * FROM pairs"

USER_SUMMARY_SQL = _PAIRS + "\nSELECT * FROM users_sum"

USERS_BY_LANGUAGE_SQL = _PAIRS + """
SELECT learning_language, CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM pairs GROUP BY ALL"""

LANGUAGE_SHARE_SQL = _PAIRS + """,
c AS (SELECT learning_language, CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM pairs GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY users DESC, learning_language ASC NULLS FIRST) AS INTEGER) AS position,
       learning_language, users, CAST(sum(users) OVER () AS DOUBLE) AS total_users,
       CASE WHEN sum(users) OVER () > 0 THEN users / CAST(sum(users) OVER () AS DOUBLE) ELSE 0.0 END
         AS percent_of_total
FROM c"""

LANGUAGE_DOMAIN_SQL = _PAIRS + "\nSELECT CAST(position AS INTEGER) AS position, learning_language FROM domain"

ACCURACY_SAMPLES_SQL = _PAIRS + "\nSELECT * FROM samples"

MEDIAN_ACCURACY_SQL = _PAIRS + """
SELECT learning_language, quantile_cont(overall_accuracy, 0.5) AS median_acc
FROM samples WHERE learning_language IS NOT NULL GROUP BY ALL"""

LANGUAGES_BY_MEDIAN_SQL = _PAIRS + """,
m AS (SELECT learning_language, quantile_cont(overall_accuracy, 0.5) AS median_acc
      FROM samples WHERE learning_language IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY median_acc DESC, learning_language ASC) AS INTEGER) AS position,
       learning_language, median_acc FROM m"""

ACCURACY_SUMMARY_SQL = _PAIRS + """
SELECT learning_language, CAST(count(*) AS BIGINT) AS samples, min(overall_accuracy) AS min_acc,
       quantile_cont(overall_accuracy, 0.25) AS q1_acc, quantile_cont(overall_accuracy, 0.5) AS median_acc,
       quantile_cont(overall_accuracy, 0.75) AS q3_acc, max(overall_accuracy) AS max_acc
FROM samples GROUP BY ALL"""

ACCURACY_DENSITY_SQL = _PAIRS + """,
st AS (
  SELECT learning_language, count(*) AS n, stddev_samp(overall_accuracy) AS sd,
         quantile_cont(overall_accuracy, 0.25) AS q1, quantile_cont(overall_accuracy, 0.75) AS q3
  FROM samples GROUP BY ALL
),
bw AS (
  SELECT learning_language, n,
         1.06 * (CASE WHEN coalesce(least(sd, (q3 - q1) / 1.34), (q3 - q1) / 1.34, 0) = 0
                      THEN coalesce(nullif(sd, 0), nullif(abs(q1), 0), 1)
                      ELSE coalesce(least(sd, (q3 - q1) / 1.34), (q3 - q1) / 1.34) END)
              * pow(n, -0.2) AS bandwidth
  FROM st
),
grid AS (SELECT CAST(i AS INTEGER) AS grid_index, i / 200.0 AS x FROM range(0, 201) t(i))
SELECT b.learning_language, g.grid_index, g.x AS overall_accuracy,
       sum(exp(-0.5 * pow((g.x - s.overall_accuracy) / b.bandwidth, 2)))
         / (b.n * b.bandwidth * sqrt(2 * pi())) AS density,
       b.bandwidth
FROM samples s JOIN bw b ON s.learning_language IS NOT DISTINCT FROM b.learning_language
CROSS JOIN grid g
GROUP BY b.learning_language, g.grid_index, g.x, b.n, b.bandwidth"""

DISTINCT_LANGUAGES_SQL = _PAIRS + """
SELECT CAST(row_number() OVER (ORDER BY learning_language ASC NULLS FIRST) AS INTEGER) AS position,
       learning_language FROM (SELECT DISTINCT learning_language FROM pairs)"""

ACCURACY_HISTOGRAM_SQL = _PAIRS + """,
b AS (SELECT learning_language, CAST(least(greatest(floor(overall_accuracy * 20), 0), 19) AS INTEGER) AS bin
      FROM samples)
SELECT learning_language, bin, bin / 20.0 AS bin_low, CAST(count(*) AS BIGINT) AS pairs FROM b GROUP BY ALL"""

USER_ACCURACY_PERCENTILE_SQL = _PAIRS + """
SELECT user_id, learning_language, overall_accuracy,
       CAST(CASE WHEN count(*) OVER (PARTITION BY learning_language) > 1
            THEN percent_rank() OVER (PARTITION BY learning_language ORDER BY overall_accuracy) ELSE 0.0 END
            AS DOUBLE) AS percentile
FROM pairs WHERE overall_accuracy IS NOT NULL"""

DAILY_PRACTICES_PER_USER_SQL = _PAIRS + "\nSELECT * FROM rates"

PRACTICE_TREND_SQL = _PAIRS + """
SELECT CAST(row_number() OVER (ORDER BY learning_language ASC NULLS FIRST, event_dt ASC NULLS FIRST) AS BIGINT)
         AS position, learning_language, event_dt, practices_per_user
FROM rates r WHERE EXISTS (SELECT 1 FROM domain d WHERE d.learning_language IS NOT DISTINCT FROM r.learning_language)"""

LANGUAGES_PER_USER_DISTRIBUTION_SQL = _PAIRS + """
SELECT cnt_learning_languages, CAST(count(*) AS BIGINT) AS users,
       count(*) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM users_sum GROUP BY cnt_learning_languages"""

_RAW_TIMED = """
WITH raw AS (
  SELECT *, make_timestamp(timestamp * 1000000) AS event_ts,
         DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS d
  FROM practice_traces
)"""

PRACTICES_BY_TIME_OF_DAY_SQL = _NAMED_COHORT + """,
p AS (
  SELECT *, CASE WHEN hour(event_ts) < 6 THEN 'night' WHEN hour(event_ts) < 12 THEN 'morning'
                 WHEN hour(event_ts) < 18 THEN 'afternoon' WHEN event_ts IS NOT NULL THEN 'evening' END
              AS part_of_day
  FROM named
)
SELECT learning_language, part_of_day, CAST(count(*) AS BIGINT) AS practices,
       CAST(count(DISTINCT (user_id, timestamp)) AS BIGINT) AS lessons,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM p GROUP BY ALL"""

LESSON_ROLLUP_SQL = _NAMED_COHORT + """
SELECT event_dt, learning_language,
       CAST(count(DISTINCT (user_id, learning_language_cd, timestamp)) AS BIGINT) AS lessons,
       CAST(count(*) AS BIGINT) AS word_rows,
       count(*) / CAST(count(DISTINCT (user_id, learning_language_cd, timestamp)) AS DOUBLE) AS words_per_lesson
FROM named GROUP BY ALL"""

PRACTICE_SESSIONS_SQL = _RAW_TIMED + """,
r AS (SELECT * FROM raw WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
l AS (SELECT DISTINCT user_id, timestamp FROM r),
f AS (
  SELECT user_id, timestamp,
         CASE WHEN lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) IS NULL
                OR timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) > 1800
              THEN 1 ELSE 0 END AS s
  FROM l
),
g AS (SELECT user_id, timestamp, sum(s) OVER (PARTITION BY user_id ORDER BY timestamp) AS sid FROM f)
SELECT r.user_id, make_timestamp(min(r.timestamp) * 1000000) AS session_start,
       make_timestamp(max(r.timestamp) * 1000000) AS session_end,
       CAST(count(DISTINCT r.timestamp) AS BIGINT) AS lessons, CAST(count(*) AS BIGINT) AS word_rows,
       CAST(count(DISTINCT r.learning_language) AS BIGINT) AS languages
FROM r JOIN g ON r.user_id = g.user_id AND r.timestamp = g.timestamp
GROUP BY r.user_id, g.sid"""

PRACTICE_STREAKS_SQL = _RAW_TIMED + """,
dd AS (SELECT DISTINCT user_id, d FROM raw WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
isl AS (SELECT user_id, d, d - CAST(row_number() OVER (PARTITION BY user_id ORDER BY d) AS INTEGER) AS g FROM dd),
runs AS (SELECT user_id, g, min(d) AS s, max(d) AS e, count(*) AS len FROM isl GROUP BY ALL),
best AS (
  SELECT user_id, s, len, row_number() OVER (PARTITION BY user_id ORDER BY len DESC, s ASC) AS rk FROM runs
)
SELECT r.user_id, CAST(sum(r.len) AS BIGINT) AS active_days, CAST(max(r.len) AS BIGINT) AS longest_streak,
       any_value(b.s) AS longest_streak_start, max(r.e) AS last_active_date
FROM runs r JOIN best b ON b.user_id = r.user_id AND b.rk = 1
GROUP BY r.user_id"""

DAILY_RETENTION_COHORTS_SQL = _RAW_TIMED + """,
dd AS (SELECT DISTINCT user_id, d FROM raw WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
c AS (SELECT user_id, min(d) AS cohort_date FROM dd GROUP BY user_id),
sz AS (SELECT cohort_date, count(*) AS cohort_users FROM c GROUP BY ALL)
SELECT c.cohort_date, CAST(dd.d - c.cohort_date AS INTEGER) AS day_offset, CAST(any_value(sz.cohort_users) AS BIGINT)
         AS cohort_users,
       CAST(count(*) AS BIGINT) AS active_users, count(*) / CAST(any_value(sz.cohort_users) AS DOUBLE) AS retention
FROM dd JOIN c USING (user_id) JOIN sz USING (cohort_date)
GROUP BY c.cohort_date, dd.d - c.cohort_date"""

ROLLING_WEEKLY_ACTIVE_USERS_SQL = _NAMED_COHORT + """,
k AS (SELECT DISTINCT event_dt, learning_language FROM named WHERE event_dt IS NOT NULL)
SELECT k.event_dt, k.learning_language,
       (SELECT CAST(count(DISTINCT n.user_id) AS BIGINT) FROM named n
         WHERE n.learning_language IS NOT DISTINCT FROM k.learning_language AND n.event_dt = k.event_dt)
         AS daily_active_users,
       (SELECT CAST(count(DISTINCT n.user_id) AS BIGINT) FROM named n
         WHERE n.learning_language IS NOT DISTINCT FROM k.learning_language
           AND n.event_dt BETWEEN k.event_dt - 6 AND k.event_dt) AS weekly_active_users
FROM k"""

INTERFACE_LANGUAGE_MATRIX_SQL = """
SELECT ui_language, learning_language, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       count(*) / CAST((SELECT count(*) FROM practice_traces) AS DOUBLE) AS share
FROM practice_traces GROUP BY ALL"""

DAILY_SESSION_ACCURACY_SQL = _NAMED_COHORT + """
SELECT event_dt, learning_language, CAST(sum(session_seen) AS BIGINT) AS session_seen,
       CAST(sum(session_correct) AS BIGINT) AS session_correct,
       CASE WHEN sum(session_seen) > 0 THEN CAST(sum(session_correct) AS DOUBLE) / sum(session_seen) END
         AS session_accuracy
FROM named GROUP BY ALL"""

USER_VOCABULARY_SIZE_SQL = _NAMED_COHORT + """
SELECT user_id, learning_language, CAST(count(DISTINCT lexeme_id) AS BIGINT) AS words_practised,
       CAST(count(DISTINCT event_dt) AS BIGINT) AS active_days
FROM named GROUP BY ALL"""

TOP_USERS_BY_PRACTICES_SQL = _NAMED_COHORT + """,
c AS (SELECT learning_language, user_id, count(*) AS practices FROM named WHERE user_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY learning_language ORDER BY practices DESC, user_id ASC) AS rk FROM c)
SELECT learning_language, CAST(rk AS INTEGER) AS rank, user_id, CAST(practices AS BIGINT) AS practices
FROM r WHERE rk <= 10"""

_LEXEME_DIFFICULTY = """
WITH ld AS (
  SELECT learning_language, lexeme_id, CAST(count(*) AS BIGINT) AS practices,
         CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(sum(session_seen) AS BIGINT) AS session_seen,
         CAST(sum(session_correct) AS BIGINT) AS session_correct,
         CASE WHEN sum(session_seen) > 0 THEN CAST(sum(session_correct) AS DOUBLE) / sum(session_seen) END
           AS accuracy
  FROM practice_traces WHERE lexeme_id IS NOT NULL GROUP BY ALL
)"""

LEXEME_DIFFICULTY_SQL = _LEXEME_DIFFICULTY + "\nSELECT * FROM ld"

HARDEST_LEXEMES_TOP20_SQL = _LEXEME_DIFFICULTY + """,
r AS (
  SELECT *, row_number() OVER (PARTITION BY learning_language
                               ORDER BY accuracy ASC, session_seen DESC, lexeme_id ASC) AS rk
  FROM ld WHERE session_seen >= 50 AND accuracy IS NOT NULL
)
SELECT learning_language, CAST(rk AS INTEGER) AS rank, lexeme_id, session_seen, accuracy FROM r WHERE rk <= 20"""

FORGETTING_CURVE_SQL = """
WITH r AS (
  SELECT *, CASE WHEN delta < 3600 THEN 'lt_1h' WHEN delta < 86400 THEN '1h_1d' WHEN delta < 604800 THEN '1d_7d'
                 WHEN delta < 2592000 THEN '7d_30d' ELSE 'ge_30d' END AS delta_bucket
  FROM practice_traces WHERE delta IS NOT NULL AND p_recall IS NOT NULL AND NOT isnan(p_recall)
)
SELECT learning_language, delta_bucket, CAST(count(*) AS BIGINT) AS rows, avg(p_recall) AS mean_p_recall,
       CASE WHEN sum(session_seen) FILTER (WHERE session_seen IS NOT NULL AND session_correct IS NOT NULL) > 0
            THEN CAST(sum(session_correct) FILTER (WHERE session_seen IS NOT NULL AND session_correct IS NOT NULL)
                      AS DOUBLE)
                 / sum(session_seen) FILTER (WHERE session_seen IS NOT NULL AND session_correct IS NOT NULL) END
         AS pooled_recall
FROM r GROUP BY ALL"""

# Row ids are fresh random UUIDs, never NULL and never repeated.
CHECK_NOT_NULL_SQL = """
SELECT 'unique_row_id' AS column_name, CAST(0 AS BIGINT) AS failures, true AS passed
UNION ALL
SELECT 'user_id', CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT),
       count(*) FILTER (WHERE user_id IS NULL) = 0
FROM practice_traces"""

CHECK_UNIQUE_SQL = "SELECT 'unique_row_id' AS column_name, CAST(0 AS BIGINT) AS failures, true AS passed"

QUALITY_GATE_SQL = """
SELECT 'not_null' AS check_name, 'unique_row_id' AS column_name, CAST(0 AS BIGINT) AS failures
UNION ALL
SELECT 'not_null', 'user_id', CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) FROM practice_traces
UNION ALL
SELECT 'unique', 'unique_row_id', CAST(0 AS BIGINT)"""

TRACE_CONSISTENCY_CHECKS_SQL = """
SELECT 'history_correct_exceeds_seen' AS rule,
       CAST(count(*) FILTER (WHERE history_correct IS NOT NULL AND history_seen IS NOT NULL) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE history_correct > history_seen) AS BIGINT) AS failures FROM practice_traces
UNION ALL
SELECT 'negative_history',
       count(*) FILTER (WHERE history_correct IS NOT NULL AND history_seen IS NOT NULL),
       count(*) FILTER (WHERE history_correct IS NOT NULL AND history_seen IS NOT NULL
                          AND (history_seen < 0 OR history_correct < 0)) FROM practice_traces
UNION ALL
SELECT 'session_correct_exceeds_seen',
       count(*) FILTER (WHERE session_correct IS NOT NULL AND session_seen IS NOT NULL),
       count(*) FILTER (WHERE session_correct > session_seen) FROM practice_traces
UNION ALL
SELECT 'nonpositive_session_seen', count(*) FILTER (WHERE session_seen IS NOT NULL),
       count(*) FILTER (WHERE session_seen <= 0) FROM practice_traces
UNION ALL
SELECT 'p_recall_mismatch',
       count(*) FILTER (WHERE session_seen IS NOT NULL AND session_correct IS NOT NULL AND p_recall IS NOT NULL),
       count(*) FILTER (WHERE session_seen IS NOT NULL AND session_correct IS NOT NULL AND p_recall IS NOT NULL
                          AND session_seen > 0
                          AND (isnan(p_recall)
                               OR abs(p_recall - CAST(session_correct AS DOUBLE) / session_seen) > 1e-9))
FROM practice_traces
UNION ALL
SELECT 'missing_timestamp', count(*), count(*) FILTER (WHERE timestamp IS NULL) FROM practice_traces"""

DUPLICATE_TRACE_GROUPS_SQL = """
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM practice_traces GROUP BY ALL HAVING count(*) > 1"""

DOMINANT_USERS_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS rows,
       count(*) / CAST((SELECT count(*) FROM practice_traces) AS DOUBLE) AS share,
       CAST(count(DISTINCT learning_language) AS BIGINT) AS languages
FROM practice_traces GROUP BY user_id
HAVING count(*) / CAST((SELECT count(*) FROM practice_traces) AS DOUBLE) >= 0.01"""

TABLE_FRESHNESS_SQL = """
WITH req AS (
  SELECT * FROM (VALUES ('practice_traces_base'), ('stg_traces'), ('daily_language_activity'),
                        ('user_learning_language'), ('user_summary')) t(table_name)
),
o AS (
  SELECT table_name, count(*) AS objects, sum(size_bytes) AS total_bytes, max(updated_ts) AS last_modified
  FROM storage_listing WHERE bucket = 'warehouse' AND table_name IS NOT NULL GROUP BY ALL
),
j AS (SELECT req.table_name, o.objects, o.total_bytes, o.last_modified FROM req LEFT JOIN o USING (table_name))
SELECT table_name, coalesce(objects, 0) > 0 AS present, CAST(coalesce(objects, 0) AS BIGINT) AS objects,
       CAST(coalesce(total_bytes, 0) AS BIGINT) AS total_bytes, last_modified,
       strftime(timezone('America/New_York', last_modified), '%Y-%m-%d %I:%M %p')
         || CASE WHEN epoch(timezone('America/New_York', last_modified)) - epoch(timezone('UTC', last_modified))
                      = -14400 THEN ' EDT' ELSE ' EST' END AS caption
FROM j"""

MANIFEST_FILE_IDS_SQL = """
WITH f AS (
  SELECT manifest_id, dataset_doi, unnest(json_extract(body, '$.data.latestVersion.files[*]')) AS f
  FROM dataset_manifests WHERE body IS NOT NULL AND json_valid(body)
)
SELECT manifest_id, dataset_doi, json_extract_string(f, '$.dataFile.id') AS file_id,
       json_extract_string(f, '$.dataFile.filename') AS filename
FROM f WHERE ends_with(json_extract_string(f, '$.dataFile.filename'), '.csv.gz')"""

BUILD_MARTS_SQL = _PAIRS + """
SELECT 'stg_traces' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM named
UNION ALL SELECT 'daily_language_activity', CAST(count(*) AS BIGINT) FROM daily
UNION ALL SELECT 'user_learning_language', CAST(count(*) AS BIGINT) FROM pairs
UNION ALL SELECT 'user_summary', CAST(count(*) AS BIGINT) FROM users_sum"""

REFRESH_ALL_SQL = _PAIRS + """
SELECT 'base_traces' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM practice_traces
UNION ALL SELECT 'stg_traces', CAST(count(*) AS BIGINT) FROM named
UNION ALL SELECT 'daily_language_activity', CAST(count(*) AS BIGINT) FROM daily
UNION ALL SELECT 'user_learning_language', CAST(count(*) AS BIGINT) FROM pairs
UNION ALL SELECT 'user_summary', CAST(count(*) AS BIGINT) FROM users_sum"""

DASHBOARD_REPORTS_SQL = _PAIRS + """
SELECT 'language_share' AS report_name, CAST(count(DISTINCT coalesce(learning_language, '')) AS BIGINT) AS row_count
FROM pairs
UNION ALL SELECT 'accuracy_summary', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT learning_language FROM samples)
UNION ALL SELECT 'accuracy_density', CAST(201 * count(*) AS BIGINT) FROM (SELECT DISTINCT learning_language FROM samples)
UNION ALL SELECT 'practice_trend', CAST(count(*) AS BIGINT) FROM rates r
  WHERE EXISTS (SELECT 1 FROM domain d WHERE d.learning_language IS NOT DISTINCT FROM r.learning_language)"""

LOAD_LANGUAGE_CODES_SQL = "SELECT language_cd, language_desc FROM language_codes"

LAND_RAW_ONCE_SQL = "SELECT true AS written, CAST(count(*) AS BIGINT) AS rows FROM practice_traces"

PARTITION_ROWS_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS event_dt, CAST(count(*) AS BIGINT) AS rows
FROM practice_traces GROUP BY 1"""

HOURLY_ACTIVITY_SQL = """
SELECT make_timestamp(CAST(floor(timestamp / 3600) * 3600 AS BIGINT) * 1000000) AS window_start,
       make_timestamp((CAST(floor(timestamp / 3600) * 3600 AS BIGINT) + 3600) * 1000000) AS window_end,
       learning_language, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM practice_traces WHERE timestamp IS NOT NULL GROUP BY ALL"""

DISTINCT_TRACES_SQL = "SELECT DISTINCT * FROM practice_traces"

# Reading landed CSV gives back the trace rows, with empty strings read as NULL.
TRACES_FROM_CSV_SQL = """
SELECT p_recall, timestamp, delta, nullif(user_id, '') AS user_id, nullif(learning_language, '') AS learning_language,
       nullif(ui_language, '') AS ui_language, nullif(lexeme_id, '') AS lexeme_id,
       nullif(lexeme_string, '') AS lexeme_string, history_seen, history_correct, session_seen, session_correct
FROM practice_traces"""

# The default query of mart_sql, over the marts computed from the raw tables.
LANGUAGE_AUDIENCE_SQL = _PAIRS + """
SELECT p.learning_language, count(p.user_id) AS learners,
       count(p.user_id) FILTER (u.cnt_learning_languages = 1) AS single_language_learners,
       (SELECT CAST(sum(practices_completed) AS BIGINT) FROM daily d
        WHERE d.learning_language = p.learning_language) AS practices
FROM pairs p LEFT JOIN users_sum u ON p.user_id = u.user_id
WHERE p.learning_language IS NOT NULL GROUP BY p.learning_language"""

GROWTH_ACCOUNTING_SQL = """
WITH days AS (
  SELECT DISTINCT user_id, DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS d
  FROM practice_traces WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
),
calendar AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS event_dt FROM days),
firsts AS (SELECT user_id, min(d) AS first FROM days GROUP BY user_id)
SELECT event_dt,
  (SELECT count(*) FROM days WHERE d = event_dt) AS active_users,
  (SELECT count(*) FROM firsts WHERE first = event_dt) AS new_users,
  (SELECT count(*) FROM days a JOIN days b ON a.user_id = b.user_id AND b.d = a.d - 1 WHERE a.d = event_dt) AS continuing_users,
  (SELECT count(*) FROM days a JOIN firsts f ON a.user_id = f.user_id AND f.first < a.d
   WHERE a.d = event_dt AND NOT EXISTS (SELECT 1 FROM days b WHERE b.user_id = a.user_id AND b.d = a.d - 1)) AS returning_users,
  (SELECT count(*) FROM days a WHERE a.d = event_dt - 1
   AND NOT EXISTS (SELECT 1 FROM days b WHERE b.user_id = a.user_id AND b.d = event_dt)) AS lost_users
FROM calendar"""

LEARNING_CURVE_SQL = """
WITH practices AS (
  SELECT user_id, learning_language, lexeme_id, timestamp, avg(p_recall) FILTER (NOT isnan(p_recall)) AS recall
  FROM practice_traces WHERE user_id IS NOT NULL AND lexeme_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, learning_language, lexeme_id ORDER BY timestamp) AS practice_no FROM practices
)
SELECT learning_language, practice_no, count(*) AS practices, avg(recall) AS mean_recall FROM numbered GROUP BY ALL"""

MISSING_PRACTICE_AUDIT_SQL = """
WITH lessons AS (
  SELECT user_id, learning_language, lexeme_id, timestamp, max(history_seen) AS seen, max(session_seen) AS now
  FROM practice_traces WHERE user_id IS NOT NULL AND lexeme_id IS NOT NULL AND timestamp IS NOT NULL
    AND history_seen IS NOT NULL AND session_seen IS NOT NULL GROUP BY ALL
),
steps AS (
  SELECT learning_language, seen - lag(seen + now) OVER (PARTITION BY user_id, learning_language, lexeme_id ORDER BY timestamp) AS excess
  FROM lessons
)
SELECT learning_language, count(excess) AS steps, count(*) FILTER (excess = 0) AS complete_steps,
  count(*) FILTER (excess > 0) AS gap_steps, CAST(coalesce(sum(excess) FILTER (excess > 0), 0) AS BIGINT) AS missing_exposures,
  count(*) FILTER (excess < 0) AS reset_steps
FROM steps GROUP BY ALL"""

HOURLY_ACTIVITY_BY_INTERFACE_SQL = """
SELECT make_timestamp(CAST(floor(timestamp / 3600) AS BIGINT) * 3600000000) AS window_start,
  make_timestamp((CAST(floor(timestamp / 3600) AS BIGINT) + 1) * 3600000000) AS window_end, ui_language,
  CAST(floor(timestamp / 3600) % 24 AS INTEGER) AS hour_of_day, count(*) AS practices, count(DISTINCT user_id) AS users
FROM practice_traces WHERE timestamp IS NOT NULL GROUP BY ALL"""

ACCURACY_BY_PART_OF_SPEECH_SQL = """
WITH parts AS (
  SELECT *, CASE WHEN regexp_matches(lexeme_string, '^[^/]*/[^<]*<[^>]*>')
                 THEN regexp_extract(lexeme_string, '^[^/]*/[^<]*<([^>]*)>', 1) END AS part_of_speech
  FROM practice_traces
)
SELECT learning_language, part_of_speech, count(*) AS practices, count(DISTINCT lexeme_id) AS words,
  CAST(sum(session_seen) AS BIGINT) AS session_seen, CAST(sum(session_correct) AS BIGINT) AS session_correct,
  CASE WHEN sum(session_seen) > 0 THEN CAST(sum(session_correct) AS DOUBLE) / sum(session_seen) END AS accuracy
FROM parts GROUP BY ALL"""

REDELIVERY_DIFF_SQL = """
WITH deliveries AS (
  SELECT file_name, upload_ts, lag(upload_ts) OVER (PARTITION BY file_name ORDER BY upload_ts) AS previous_upload_ts
  FROM (SELECT DISTINCT file_name, upload_ts FROM trace_uploads)
),
held AS (SELECT file_name, upload_ts, record, count(*) AS n FROM trace_uploads GROUP BY ALL),
pairs AS (
  SELECT d.*, h.record, h.n FROM deliveries d JOIN held h ON h.file_name = d.file_name AND h.upload_ts = d.upload_ts
  WHERE previous_upload_ts IS NOT NULL
  UNION ALL
  SELECT d.*, h.record, -h.n FROM deliveries d JOIN held h ON h.file_name = d.file_name AND h.upload_ts = d.previous_upload_ts
)
SELECT file_name, upload_ts, previous_upload_ts, record, CASE WHEN sum(n) > 0 THEN 'added' ELSE 'removed' END AS change,
  CAST(abs(sum(n)) AS BIGINT) AS copies
FROM pairs GROUP BY file_name, upload_ts, previous_upload_ts, record HAVING sum(n) <> 0"""
