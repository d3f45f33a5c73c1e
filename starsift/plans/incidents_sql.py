"""DuckDB SQL equivalents of the queries in ``plans.incidents``."""

from starsift.plans.sql_parts import measured, strip_whitespace, to_utc

_MEASURED_REVIEWS = f"""
reviews AS (
    SELECT * FROM raw_reviews JOIN store_apps USING (app_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY app_id, review_id ORDER BY reviewed_at DESC NULLS LAST, ingest_seq DESC)
), {measured("reviews", "ingest_seq", "content")}"""

SENTIMENT_BY_RELEASE = f"""
WITH {_MEASURED_REVIEWS},
releases AS (
    SELECT app_name, app_version, count(*) AS reviews,
        avg(score) FILTER (score BETWEEN 1 AND 5) AS mean_rating, avg(new_score) AS mean_sentiment,
        100.0 * count(*) FILTER (new_label = 'POSITIVE') / count(*) AS percent_positive
    FROM measured WHERE app_version IS NOT NULL GROUP BY ALL
)
SELECT *, mean_sentiment - (
    SELECT avg(new_score) FROM measured
    WHERE measured.app_name = releases.app_name AND measured.app_version <> releases.app_version
) AS sentiment_gap
FROM releases"""

COMPLAINT_SPIKES = f"""
WITH {_MEASURED_REVIEWS},
days AS (
    SELECT app_name, {to_utc("reviewed_at")}::DATE AS review_date, count(*) AS reviews,
        count(*) FILTER (polarity < -0.2) AS complaints
    FROM measured WHERE reviewed_at IS NOT NULL GROUP BY ALL
)
SELECT days.*,
    coalesce(sum(earlier.complaints) FILTER (days.review_date - earlier.review_date <= 28), 0)
        / least(28, max(days.review_date - earlier.review_date)) AS usual_complaints
FROM days JOIN days earlier
    ON earlier.app_name = days.app_name AND days.review_date - earlier.review_date BETWEEN 1 AND 365
GROUP BY ALL
HAVING max(days.review_date - earlier.review_date) >= 7
    AND days.complaints >= greatest(3, round(3 * usual_complaints, 9))"""

ENDORSED_COMPLAINTS = f"""
WITH {_MEASURED_REVIEWS},
topics(topic, triggers) AS (VALUES
    ('performance', ['slow', 'lag']), ('authentication', ['login', 'password']),
    ('updates', ['update'])
)
SELECT app_name, topic,
    row_number() OVER (
        PARTITION BY app_name, topic ORDER BY thumbs_up DESC NULLS LAST, review_id NULLS LAST
    )::INTEGER AS example_rank,
    review_id, thumbs_up, {strip_whitespace("content")} AS review_text
FROM measured JOIN topics ON words && triggers WHERE polarity < -0.2 QUALIFY example_rank <= 3"""
