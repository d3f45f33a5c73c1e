"""DuckDB batch queries that reproduce the output tables of ``plans.streams``."""

from starsift.plans.collection_sql import DEDUPE_REVIEWS
from starsift.plans.insights_sql import BIAS_CHECK_ROWS, BIAS_MEASURES
from starsift.plans.sql_parts import (
    EXPORTED,
    FIRST_ARRIVALS,
    MEASURED_RECORDS,
    PARSED_LINES,
    TOP_KEYWORDS,
    has_column,
    measured,
    strip_whitespace,
    summary,
    to_utc,
)
from starsift.plans.warehouse_sql import STORED_AND_UNSEEN

STREAM_LANDING_INGEST = f"""
WITH {PARSED_LINES}
SELECT file_name, app_name, rating, reviewed_at::DATE AS review_date,
    {strip_whitespace("content")} AS review_text, review_id, 'Google Play Store' AS source
FROM lines JOIN store_apps USING (app_id)"""

STREAM_SCORE_EXPORTS = f"""
WITH {EXPORTED}, {measured("exported", "file_name, record_no", "review_text")},
figures AS (
    SELECT file_name, count(record_no) AS records,
        count(*) FILTER (new_label = 'POSITIVE') AS positive_reviews,
        count(*) FILTER (new_label = 'NEGATIVE') AS negative_reviews,
        avg(new_score) AS mean_sentiment
    FROM files LEFT JOIN measured USING (file_name)
    WHERE NOT broken AND {has_column("Review Text")} AND {has_column("Rating")} GROUP BY file_name
)
SELECT file_name, if(figures.records IS NULL, 'skipped', 'scored') AS status,
    figures.* EXCLUDE (file_name)
FROM files LEFT JOIN figures USING (file_name)"""

STREAM_DEDUPE_REVIEWS = f"SELECT * EXCLUDE (copies) FROM ({DEDUPE_REVIEWS})"

STREAM_NEWEST_REVIEWS = f"""
WITH versions AS (
    SELECT * REPLACE ({to_utc("reviewed_at")} AS reviewed_at) FROM raw_reviews r
    QUALIFY 1 = row_number() OVER (
        PARTITION BY app_id, review_id ORDER BY r.reviewed_at DESC NULLS LAST, ingest_seq)
)
SELECT app_id,
    row_number() OVER (
        PARTITION BY app_id ORDER BY reviewed_at DESC NULLS LAST, ingest_seq
    )::INTEGER AS recency_rank,
    review_id, ingest_seq, content, score, reviewed_at
FROM versions QUALIFY recency_rank <= 400"""

STREAM_SENTIMENT_SUMMARY = f"""
WITH {FIRST_ARRIVALS}, {measured("reviews", "ingest_seq", "content")}
{summary("measured", "new_score", "new_label")}"""

STREAM_DAILY_COUNTS_WITH_CUTOFF = f"""
SELECT app_id, {to_utc("reviewed_at")}::DATE AS review_date, count(*) AS records,
    count(DISTINCT [review_id]) AS reviews, count(*) FILTER (score = 1) AS one_star_records
FROM raw_reviews WHERE {to_utc("reviewed_at")} >= {to_utc("fetched_at")} - INTERVAL 168 HOUR
GROUP BY ALL"""

STREAM_DAILY_SENTIMENT = f"""
WITH {MEASURED_RECORDS}
SELECT {to_utc("reviewed_at")}::DATE AS review_date, app_id, coalesce(score, 0) AS rating,
    count(*) AS records, count(new_score) AS review_count, avg(new_score) AS mean_sentiment
FROM measured WHERE reviewed_at IS NOT NULL GROUP BY ALL"""

STREAM_DRIVERS_PAIN_POINTS = (
    f"WITH {MEASURED_RECORDS}, {TOP_KEYWORDS} SELECT * FROM top_keywords"
)

STREAM_BIAS_ALERTS = f"""
WITH measures AS (
    SELECT app_name, date_trunc('month', review_date)::DATE AS review_month, count(*) AS reviews,
        {BIAS_MEASURES}
    FROM scored_reviews WHERE app_name IS NOT NULL AND review_date IS NOT NULL GROUP BY ALL
), {BIAS_CHECK_ROWS}
SELECT app_name, review_month, check_name, measured, reviews FROM checks WHERE fired"""

STREAM_WAREHOUSE_LOAD = f"""
WITH {STORED_AND_UNSEEN},
names AS (SELECT name AS bank_name FROM banks UNION SELECT bank_name FROM unseen),
held AS (
    SELECT bank_name, sentiment_score, false AS is_new FROM stored
    UNION ALL SELECT bank_name, sentiment_score, true FROM unseen
)
SELECT bank_name, bank_name NOT IN (SELECT name FROM banks) AS new_bank,
    count(*) FILTER (is_new) AS appended, count(is_new) AS reviews,
    avg(sentiment_score) AS mean_sentiment
FROM names LEFT JOIN held USING (bank_name) GROUP BY bank_name"""

# Counts of the rows that the streams reject.
REJECTED_LINE_COUNT = f"""
SELECT count(*) - (SELECT count(*) FROM ({STREAM_LANDING_INGEST}))
FROM landed_lines WHERE {strip_whitespace("raw_line")} <> ''"""

LATE_RECORD_COUNT = f"""
SELECT (SELECT count(*) FROM raw_reviews) - sum(records) FROM ({STREAM_DAILY_COUNTS_WITH_CUTOFF})"""

KEYLESS_REVIEW_COUNT = """
SELECT count(*) FROM scored_reviews WHERE app_name IS NULL OR review_id IS NULL"""
