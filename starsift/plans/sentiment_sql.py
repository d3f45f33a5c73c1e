"""DuckDB SQL equivalents of the queries in ``plans.sentiment``."""

from starsift.plans.sql_parts import (
    EXPORTED,
    MEASURED_ARCHIVE,
    MEASURED_RECORDS,
    NEWEST_REVIEWS,
    measured,
    strip_whitespace,
    summary,
    words,
)

LEXICON_POLARITY = f"""
WITH {MEASURED_ARCHIVE}
SELECT row_id, len(words)::INTEGER AS word_count, matched_words, polarity FROM measured"""

POLARITY_WITH_NEGATION = f"""
WITH occurrences AS (
    SELECT row_id, unnest(words) AS term, unnest(list_prepend('', words)) AS word_before
    FROM (SELECT row_id, {words("review_text")} AS words FROM scored_reviews)
),
matches AS (
    SELECT row_id, polarity AS value, word_before IN ('no', 'not', 'never') AS negated
    FROM occurrences JOIN polarity_lexicon USING (term)
)
SELECT row_id, count(value)::INTEGER AS matched_words,
    (count(*) FILTER (negated))::INTEGER AS negated_words,
    coalesce(round(avg(if(negated, -value, value)), 9), 0) + 0.0 AS polarity
FROM scored_reviews LEFT JOIN matches USING (row_id) GROUP BY row_id"""

POLARITY_BANDS = f"""
WITH {MEASURED_ARCHIVE}
SELECT app_name, count(*) FILTER (side = 'driver') AS positive_reviews,
    count(*) FILTER (side = 'pain_point') AS negative_reviews,
    count(*) FILTER (side IS NULL) AS neutral_reviews, avg(polarity) AS mean_polarity
FROM measured WHERE app_name IS NOT NULL GROUP BY app_name"""

SENTIMENT_MEASURES_AGREEMENT = f"""
WITH {MEASURED_ARCHIVE}
SELECT app_name,
    count(*) FILTER (sentiment_label = 'POSITIVE' AND side = 'driver') AS both_positive,
    count(*) FILTER (sentiment_label = 'NEGATIVE' AND side = 'pain_point') AS both_negative,
    count(*) FILTER (sentiment_label = 'POSITIVE' AND side = 'pain_point') AS only_model_positive,
    count(*) FILTER (sentiment_label = 'NEGATIVE' AND side = 'driver') AS only_lexicon_positive,
    count(*) FILTER (side IS NULL) AS lexicon_neutral,
    (both_positive + both_negative) / nullif(count(side), 0) AS agreement
FROM measured WHERE app_name IS NOT NULL AND sentiment_label IN ('POSITIVE', 'NEGATIVE')
GROUP BY app_name"""

SIGNED_SENTIMENT = f"""
WITH {MEASURED_RECORDS}
SELECT ingest_seq, new_label AS sentiment_label, abs(new_score) AS confidence,
    new_score AS sentiment_score
FROM measured"""

CUSTOM_SCORER_SENTIMENT = f"""
WITH matches AS (
    SELECT ingest_seq, polarity
    FROM (SELECT ingest_seq, unnest({words("content")}) AS term FROM raw_reviews)
    JOIN polarity_lexicon USING (term)
),
votes AS (
    SELECT ingest_seq, count(*) FILTER (polarity > 0) AS p, count(*) FILTER (polarity < 0) AS n
    FROM raw_reviews LEFT JOIN matches USING (ingest_seq)
    WHERE {strip_whitespace("content")} <> '' GROUP BY ingest_seq
)
SELECT ingest_seq, CASE WHEN p > n THEN 'POSITIVE' WHEN p <= n THEN 'NEGATIVE' END
        AS sentiment_label,
    if(p > n, 1, -1) * (greatest(p, n) + 1) / (p + n + 2) AS sentiment_score
FROM raw_reviews LEFT JOIN votes USING (ingest_seq)"""

LEARN_POLARITY_LEXICON = f"""
WITH labelled AS (
    SELECT sentiment_label = 'POSITIVE' AS is_positive, {words("review_text")} AS words
    FROM scored_reviews WHERE sentiment_label IN ('POSITIVE', 'NEGATIVE')
),
counts AS (
    SELECT term, count(*) FILTER (is_positive) AS positive_reviews,
        count(*) FILTER (NOT is_positive) AS negative_reviews
    FROM (SELECT is_positive, unnest(list_distinct(words)) AS term FROM labelled)
    GROUP BY term HAVING count(*) >= 5
),
shares AS (
    SELECT *, (positive_reviews + 1) / (SELECT count(*) + 2 FROM labelled WHERE is_positive) AS a,
        (negative_reviews + 1) / (SELECT count(*) + 2 FROM labelled WHERE NOT is_positive) AS b
    FROM counts
)
SELECT term, positive_reviews, negative_reviews, (a - b) / (a + b) AS polarity,
    listed.polarity AS listed_polarity
FROM shares LEFT JOIN polarity_lexicon listed USING (term)"""

SENTIMENT_JOB = f"""
WITH {EXPORTED}, {measured("exported", "file_name, record_no", "review_text")}
{summary("measured", "new_score", "new_label")}"""

SENTIMENT_BY_APP_RATING = summary(
    "scored_reviews", "sentiment_score", "sentiment_label"
)

NEWEST_REVIEWS_SENTIMENT = f"""
WITH {NEWEST_REVIEWS}, {measured("reviews", "ingest_seq", "content")}
{summary("measured", "new_score", "new_label")}"""

MEAN_SENTIMENT_BY_APP = """
WITH means AS (
    SELECT app_name, count(*) AS reviews, count(sentiment_score) AS scored,
        avg(sentiment_score) AS mean_sentiment
    FROM scored_reviews WHERE app_name IS NOT NULL GROUP BY app_name
)
SELECT *,
    if(scored > 0, row_number() OVER (
        ORDER BY round(mean_sentiment, 9) DESC NULLS LAST, app_name), NULL)::INTEGER AS app_rank,
    coalesce(app_rank = 1, false) AS is_best
FROM means"""

RATING_SENTIMENT_MISMATCH = """
SELECT app_name, count(*) FILTER (sentiment_label IN ('POSITIVE', 'NEGATIVE')) AS labelled,
    count(*) FILTER (sentiment_label = 'POSITIVE' AND rating <= 2) AS low_stars_positive,
    count(*) FILTER (sentiment_label = 'NEGATIVE' AND rating >= 4) AS high_stars_negative,
    (low_stars_positive + high_stars_negative) / nullif(labelled, 0) AS mismatch_share,
    nullif(corr(rating, sentiment_score), 'NaN'::DOUBLE) AS correlation
FROM scored_reviews WHERE app_name IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY app_name"""

MONTHLY_SENTIMENT_BY_APP = """
WITH firsts AS (
    SELECT * FROM scored_reviews WHERE app_name IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY app_name, review_id)
),
months AS (
    SELECT app_name, date_trunc('month', review_date)::DATE AS review_month, count(*) AS reviews,
        avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating,
        avg(sentiment_score) AS mean_sentiment,
        100.0 * count(*) FILTER (sentiment_label = 'POSITIVE') / count(*) AS percent_positive
    FROM firsts WHERE review_date IS NOT NULL GROUP BY ALL
)
SELECT months.*, earlier.mean_sentiment AS previous_sentiment
FROM months LEFT JOIN months earlier ON earlier.app_name = months.app_name
    AND earlier.review_month + INTERVAL 1 MONTH = months.review_month"""
