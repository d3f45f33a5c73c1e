"""DuckDB SQL equivalents of the queries in ``plans.collection``."""

from starsift.plans.sql_parts import (
    FIRST_ARRIVALS,
    NEWEST_REVIEWS,
    PARSED_LINES,
    strip_whitespace,
    to_utc,
)

_SLUG = r"regexp_replace(app_name, '[^\pL\pN]', '_', 'g')"
_EXPORT = f"""
SELECT app_name, rating, {to_utc("reviewed_at")}::DATE AS review_date,
    {strip_whitespace("content")} AS review_text, review_id, 'Google Play Store' AS source
FROM reviews"""

LANDED_JSON_INGEST = f"""
WITH {PARSED_LINES}
SELECT file_name, review_id, app_id, content, rating, reviewed_at
FROM lines WHERE app_id IS NOT NULL"""

LANDING_QUALITY_REPORT = f"""
WITH {PARSED_LINES},
judged AS (
    SELECT *, {strip_whitespace("raw_line")} = '' AS is_blank, app_id IS NOT NULL AS is_record FROM lines
)
SELECT file_name, count(*) AS lines,
    count(*) FILTER (is_blank) AS blank_lines,
    count(*) FILTER (NOT is_blank AND object IS NULL) AS corrupt_lines,
    count(object) FILTER (NOT is_record) AS no_app,
    count(app_id) AS records,
    count(app_id) FILTER (review_id IS NULL) AS no_id,
    count(app_id) FILTER (content IS NULL) AS no_text,
    count(app_id) FILTER (NOT has_score) AS bad_scores,
    count(app_id) FILTER (reviewed_at IS NULL) AS bad_times,
    count(app_id) - count(DISTINCT (app_id, review_id)) FILTER (is_record) AS repeats
FROM judged GROUP BY file_name"""

LANDED_FIELD_CENSUS = f"""
WITH {PARSED_LINES}
SELECT member.key AS field_name,
    CASE WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type) END AS json_type,
    count(*) AS records, count(DISTINCT file_name) AS files,
    count(*) / (SELECT count(object) FROM objects) AS share
FROM objects, json_each(objects.object) AS member GROUP BY 1, 2"""

LOCALE_REVIEWS_TAGGED = f"""
SELECT ingest_seq, app_id, app_name, {_SLUG} AS app_slug, review_id, content, score,
    {to_utc("reviewed_at")} AS reviewed_at
FROM raw_reviews JOIN store_apps USING (app_id) WHERE lang = 'en' AND country = 'et'"""

NEWEST_N_PER_APP = f"""
SELECT app_id,
    row_number() OVER (
        PARTITION BY app_id ORDER BY r.reviewed_at DESC NULLS LAST, ingest_seq
    )::INTEGER AS recency_rank,
    ingest_seq, review_id, {to_utc("reviewed_at")} AS reviewed_at
FROM raw_reviews r QUALIFY recency_rank <= 400"""

REVIEWS_PER_APP_TOTAL = """
WITH apps AS (
    SELECT app_name, count(ingest_seq) AS records,
        count(DISTINCT [review_id]) FILTER (ingest_seq IS NOT NULL) AS reviews
    FROM store_apps LEFT JOIN raw_reviews USING (app_id) GROUP BY app_name
)
SELECT false AS is_total, * FROM apps
UNION ALL
SELECT true, NULL, coalesce(sum(records), 0)::BIGINT, coalesce(sum(reviews), 0)::BIGINT FROM apps"""

DEDUPE_REVIEWS = f"""
SELECT ingest_seq, app_id, review_id, content, score, {to_utc("reviewed_at")} AS reviewed_at,
    count(*) OVER same_review AS copies
FROM raw_reviews WINDOW same_review AS (PARTITION BY app_id, review_id)
QUALIFY ingest_seq = min(ingest_seq) OVER same_review"""

FETCH_RUN_MANIFEST = f"""
WITH seen AS (
    SELECT app_name, review_id, {to_utc("fetched_at")} AS run_at,
        fetched_at = min(fetched_at) OVER (PARTITION BY app_id, review_id) AS is_new
    FROM raw_reviews JOIN store_apps USING (app_id)
)
SELECT app_name, run_at AS fetched_at,
    {_SLUG} || '_reviews_' || strftime(run_at, '%Y%m%d_%H%M%S') || '.csv' AS export_name,
    count(*) AS fetched, count(DISTINCT [review_id]) AS saved,
    count(DISTINCT [review_id]) FILTER (is_new) AS first_seen
FROM seen GROUP BY app_name, run_at"""

MERGE_FETCH_RUNS = f"""
WITH cleaned AS (
    SELECT app_id, review_id, ingest_seq, {to_utc("fetched_at")} AS run_at,
        struct_pack(rating := coalesce(score, 0), review_date := {to_utc("reviewed_at")}::DATE,
            review_text := {strip_whitespace("content")}) AS version
    FROM raw_reviews WHERE review_id IS NOT NULL
),
compared AS (
    SELECT *, version IS DISTINCT FROM
        lag(version) OVER (PARTITION BY app_id, review_id ORDER BY ingest_seq) AS is_written
    FROM cleaned
)
SELECT app_id, review_id, unnest(arg_max(version, ingest_seq)),
    arg_min(run_at, ingest_seq) AS created_at, arg_max(run_at, ingest_seq) AS updated_at,
    count(*) - 1 AS edits
FROM compared WHERE is_written GROUP BY app_id, review_id"""

COLLECT_AND_EXPORT = f"WITH {NEWEST_REVIEWS} {_EXPORT}"

CLEAN_AND_EXPORT_HISTORY = f"WITH {FIRST_ARRIVALS} {_EXPORT}"

# The exact counts that ``approx_distinct_reviews`` estimates.
EXACT_DISTINCT_REVIEWS = f"""
SELECT app_id, date_trunc('month', {to_utc("fetched_at")})::DATE AS fetch_month,
    count(*) AS records, count(DISTINCT (app_id, review_id)) AS reviews
FROM raw_reviews GROUP BY ROLLUP (app_id, fetch_month)"""
