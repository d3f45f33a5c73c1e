"""DuckDB SQL equivalents of the ``plans.warehouse`` queries.

Generated surrogate keys may be any unused numbers, so the ``*_WITHOUT_IDS`` statements omit them.
"""

from starsift.plans.sql_parts import cell, csv_folder, has_column, measured, number

# Defines the CTEs ``stored`` (warehouse reviews with their bank name) and ``unseen`` (archive
# reviews not yet loaded).
STORED_AND_UNSEEN = """
stored AS (
    SELECT r.*, banks.name AS bank_name FROM stored_reviews r LEFT JOIN banks ON banks.id = bank_id
),
keyed AS (
    SELECT *, app_name AS bank_name FROM scored_reviews
    WHERE app_name IS NOT NULL AND review_id IS NOT NULL
),
unseen AS (
    SELECT * FROM keyed ANTI JOIN stored USING (bank_name, review_id)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY bank_name, review_id)
)"""

WAREHOUSE_LOAD_WITHOUT_IDS = f"""
WITH {csv_folder("scored_files", "_cleaned.csv")},
incoming AS (
    SELECT file_name, {cell("Bank/App Name")} AS bank_name, {cell("Review ID")} AS review_id,
        coalesce({cell("Review Text")}, '') AS review_text, {number(cell("Rating"))} AS rating,
        {number(cell("sentiment_score"))} AS sentiment_score,
        {cell("sentiment_label")} AS sentiment_label,
        if({has_column("Source")}, {cell("Source")}, 'google_play') AS source
    FROM records WHERE {has_column("Review Text")}
)
SELECT file_name, bank_name, bank_name NOT IN (SELECT name FROM banks) AS new_bank,
    * EXCLUDE (file_name, bank_name)
FROM incoming WHERE file_name NOT IN (
    SELECT file_name FROM incoming WHERE bank_name IS NULL OR length(bank_name) > 100
        OR length(sentiment_label) > 20 OR length(source) > 50
)"""

# Equivalent of ``load_into_database``, without its free-text rejection reasons.
REVIEWS_LOADED_PER_FILE = f"""
SELECT file_name, count(bank_name) AS reviews_inserted
FROM scored_files LEFT JOIN ({WAREHOUSE_LOAD_WITHOUT_IDS}) USING (file_name)
WHERE ends_with(file_name, '_cleaned.csv') GROUP BY file_name"""

LOAD_BANKS_WITHOUT_IDS = """
WITH firsts AS (SELECT * FROM banks QUALIFY id = min(id) OVER (PARTITION BY name))
SELECT DISTINCT app_name AS bank_name, id AS existing_id,
    if(id IS NULL, 'Ethiopia', country) AS country, website
FROM scored_reviews LEFT JOIN firsts ON name = app_name WHERE app_name IS NOT NULL"""

LOAD_NEW_REVIEWS_WITHOUT_IDS = f"""
WITH {STORED_AND_UNSEEN}
SELECT bank_name, review_id, bank_name NOT IN (SELECT name FROM banks) AS new_bank,
    coalesce(review_text, '') AS review_text, rating::DOUBLE AS rating, sentiment_score,
    sentiment_label, coalesce(source, 'google_play') AS source
FROM unseen"""

UPSERT_REVIEW_SCORES = f"""
WITH {STORED_AND_UNSEEN},
changes AS (
    SELECT * FROM keyed WHERE sentiment_score IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY bank_name, review_id)
)
SELECT id AS stored_id, bank_name, review_id,
    if(row_id IS NULL, s.sentiment_score, c.sentiment_score) AS sentiment_score,
    if(row_id IS NULL, s.sentiment_label, c.sentiment_label) AS sentiment_label,
    CASE WHEN id IS NULL THEN 'inserted'
        WHEN row_id IS NOT NULL AND (s.sentiment_score IS DISTINCT FROM c.sentiment_score
            OR s.sentiment_label IS DISTINCT FROM c.sentiment_label) THEN 'updated'
        ELSE 'kept' END AS action
FROM stored s FULL JOIN changes c USING (bank_name, review_id)"""

WAREHOUSE_REMOVE_DOUBLE_LOADS = """
WITH firsts AS (SELECT id AS bank_id, min(id) OVER (PARTITION BY name) AS first_id FROM banks),
united AS (
    SELECT id, coalesce(first_id, bank_id) AS bank_id, review_id, review_text, sentiment_score
    FROM stored_reviews LEFT JOIN firsts USING (bank_id)
)
SELECT *, if(review_id IS NULL, 1, count(*) OVER same_review) AS copies
FROM united WINDOW same_review AS (PARTITION BY bank_id, review_id)
QUALIFY review_id IS NULL OR id = min(id) OVER same_review"""

WAREHOUSE_BACKFILL_SCORES = f"""
WITH {measured("stored_reviews", "id", "review_text")},
judged AS (
    SELECT *, sentiment_score IS NULL AND sentiment_label IS NULL AND new_label IS NOT NULL
        AS filled
    FROM measured
)
SELECT id, if(filled, new_score, sentiment_score) AS sentiment_score,
    if(filled, new_label, sentiment_label) AS sentiment_label, filled
FROM judged"""

WAREHOUSE_INTEGRITY_AUDIT = """
WITH named AS (
    SELECT id AS bank_id, name AS bank_name,
        if(id > min(id) OVER (PARTITION BY name), 'repeated_name', 'ok') AS verdict
    FROM banks
)
SELECT bank_id, bank_name, coalesce(verdict, 'unknown') AS status, count(id) AS reviews,
    count(id) - count(review_id) AS no_review_id, count(id) - count(sentiment_score) AS unscored,
    count(review_id) - count(DISTINCT review_id) AS surplus_copies
FROM named FULL JOIN stored_reviews USING (bank_id) GROUP BY ALL"""

WAREHOUSE_BANK_SUMMARY = f"""
WITH {STORED_AND_UNSEEN},
firsts AS (SELECT * FROM banks QUALIFY id = min(id) OVER (PARTITION BY name))
SELECT app_name, firsts.id AS bank_id, country, count(stored.id) AS reviews,
    avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating,
    avg(sentiment_score) AS mean_sentiment,
    100.0 * count(*) FILTER (sentiment_label = 'POSITIVE') / nullif(reviews, 0) AS percent_positive,
    make_timestamp(epoch_us(max(stored.created_at))) AS last_loaded_at
FROM store_apps LEFT JOIN firsts ON name = app_name LEFT JOIN stored ON bank_name = app_name
GROUP BY app_name, firsts.id, country"""

WAREHOUSE_RECONCILIATION = f"""
WITH {STORED_AND_UNSEEN},
newest AS (
    SELECT * FROM keyed QUALIFY row_id = max(row_id) OVER (PARTITION BY bank_name, review_id)
),
compared AS (
    SELECT bank_name, review_id, count(row_id) > 0 AS is_scored, count(id) > 0 AS is_stored,
        bool_and(s.sentiment_score IS NOT DISTINCT FROM n.sentiment_score
            AND s.sentiment_label IS NOT DISTINCT FROM n.sentiment_label) AS agrees
    FROM newest n FULL JOIN stored s USING (bank_name, review_id)
    WHERE bank_name IS NOT NULL AND review_id IS NOT NULL GROUP BY ALL
)
SELECT bank_name, count(*) FILTER (NOT is_stored) AS only_scored,
    count(*) FILTER (NOT is_scored) AS only_stored,
    count(*) FILTER (is_scored AND is_stored AND agrees) AS up_to_date,
    count(*) FILTER (is_scored AND is_stored AND NOT agrees) AS outdated
FROM compared GROUP BY bank_name"""
