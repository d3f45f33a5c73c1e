"""DuckDB SQL equivalents of the queries in ``plans.exports``."""

from starsift.plans.sql_parts import (
    EXPORTED,
    SCORED,
    cell,
    csv_folder,
    has_column,
    is_number,
)

CSV_ROUNDTRIP = """
SELECT row_id, nullif(app_name, '') AS app_name, rating, review_date,
    coalesce(review_text, '') AS review_text, nullif(review_id, '') AS review_id,
    nullif(source, '') AS source, sentiment_score, nullif(sentiment_label, '') AS sentiment_label
FROM scored_reviews"""

JSON_ROUNDTRIP = """
SELECT row_id, app_name, rating, review_date, review_text, review_id, source FROM scored_reviews"""

EXPORT_FILE_VALIDATION = f"""
WITH {csv_folder("export_files", ".csv")},
unusable AS (
    SELECT file_name, count(*) AS ratings FROM records
    WHERE NOT {is_number(f"trim({cell('Rating')}, ' ')")} GROUP BY file_name
)
SELECT file_name,
    CASE WHEN broken IS NULL THEN 'ignored' WHEN broken THEN 'broken'
        WHEN NOT {has_column("Review Text")} THEN 'no_text_column'
        WHEN NOT {has_column("Rating")} THEN 'no_rating_column' ELSE 'ok' END AS status,
    if(NOT broken, records, NULL) AS records,
    if(NOT broken, {has_column("Bank/App Name")}, NULL) AS has_app_column,
    if(status = 'ok', coalesce(ratings, 0), NULL) AS bad_ratings
FROM export_files LEFT JOIN files USING (file_name) LEFT JOIN unusable USING (file_name)"""

EXPORT_FOLDER_READ = f"WITH {EXPORTED} SELECT * EXCLUDE (record_no) FROM exported"

SCORED_FOLDER_UNION = f"WITH {SCORED} SELECT * EXCLUDE (record_no) FROM scored"

LATEST_EXPORT_PER_APP = rf"""
WITH {csv_folder("export_files", ".csv")},
candidates AS (
    SELECT file_name[:-29] AS app_slug, file_name,
        try_strptime(file_name[-19:-5], '%Y%m%d_%H%M%S') AS run_at, records
    FROM files
    WHERE NOT broken AND regexp_full_match(file_name, '(?s).+_reviews_\d{{8}}_\d{{6}}\.csv')
)
SELECT *, count(*) OVER (PARTITION BY app_slug) - 1 AS older_files
FROM candidates WHERE run_at IS NOT NULL
QUALIFY run_at = max(run_at) OVER (PARTITION BY app_slug)"""
