"""DuckDB SQL equivalents of the queries in ``plans.insights``."""

from starsift.plans.sql_parts import (
    FIRST_ARRIVALS,
    MEASURED_ARCHIVE,
    SCORED,
    TOP_KEYWORDS,
    keywords,
    measured,
    words,
)

BIAS_MEASURES = """
    avg((rating = 1)::INTEGER) AS one_star_share,
    avg((sentiment_label = 'NEGATIVE')::INTEGER) AS negative_share,
    avg(length(review_text)) FILTER (review_text <> '') AS mean_length"""

# Defines the ``checks`` CTE. Requires a ``measures`` table with the three ``BIAS_MEASURES`` columns.
BIAS_CHECK_ROWS = """
checks AS (
    SELECT *, 1 AS check_no, 'one_star_share' AS check_name, one_star_share AS measured,
        0.4::DOUBLE AS threshold, coalesce(one_star_share > 0.4, false) AS fired FROM measures
    UNION ALL SELECT *, 2, 'negative_share', negative_share, 0.6,
        coalesce(negative_share > 0.6, false) FROM measures
    UNION ALL SELECT *, 3, 'mean_length', mean_length, 50,
        coalesce(mean_length < 50, false) FROM measures
)"""

_RULES = """
rules(rule_no, rule_id, side, triggers, message) AS (VALUES
    (1, 'performance', 'pain_point', ['slow', 'lag'],
        'Users find the app slow: measure start-up and screen times and fix the worst.'),
    (2, 'authentication', 'pain_point', ['login', 'password'],
        'Signing in is a hurdle: shorten it, and offer fingerprint or face unlock.'),
    (3, 'updates', 'pain_point', ['update'],
        'Updates cause complaints: roll them out in stages and say what changed.'),
    (4, 'interface', 'driver', ['easy', 'simple'],
        'Ease of use wins praise: keep the screens simple as features are added.'),
    (5, 'support', 'driver', ['service', 'support'],
        'Good service gets noticed: add ways to reach support and answer sooner.')
)"""


def _top_keywords_by_app(key_column: str) -> str:
    return f"""
top_keywords AS (
    SELECT app_name, side,
        row_number() OVER (PARTITION BY app_name, side ORDER BY count(*) DESC, keyword)::INTEGER
            AS keyword_rank,
        keyword, count(*) AS mentions, count(DISTINCT {key_column}) AS reviews
    FROM (
        SELECT {key_column}, app_name, side, unnest({keywords("words")}) AS keyword FROM measured
        WHERE side IS NOT NULL AND app_name IS NOT NULL
    )
    GROUP BY app_name, side, keyword QUALIFY keyword_rank <= 10
)"""


def _best_app(source_table: str) -> str:
    return f"""
best AS (
    SELECT app_name, avg(sentiment_score) AS mean_sentiment FROM {source_table}
    WHERE app_name IS NOT NULL AND sentiment_score IS NOT NULL
    GROUP BY app_name ORDER BY round(mean_sentiment, 9) DESC, app_name LIMIT 1
)"""


KEYWORD_TOKENS = (
    f"SELECT row_id, {keywords(words('review_text'))} AS keywords FROM scored_reviews"
)

KEYWORD_COUNTS = f"""
SELECT keyword, count(*) AS mentions, count(DISTINCT row_id) AS reviews,
    count(DISTINCT app_name) AS apps
FROM (
    SELECT row_id, app_name, unnest({keywords(words("review_text"))}) AS keyword
    FROM scored_reviews
)
GROUP BY keyword"""

DRIVERS_PAIN_POINTS = (
    f"WITH {MEASURED_ARCHIVE}, {TOP_KEYWORDS} SELECT * FROM top_keywords"
)

DRIVERS_PAIN_POINTS_BY_APP = f"""
WITH {MEASURED_ARCHIVE}, {_top_keywords_by_app("row_id")} SELECT * FROM top_keywords"""

# The keyword mentions that ``approx_frequent_keywords`` takes as input.
KEYWORDS_PER_SIDE = f"""
WITH {MEASURED_ARCHIVE}
SELECT side, flatten(list({keywords("words")})) AS keywords
FROM measured WHERE side IS NOT NULL GROUP BY side"""

WORDCLOUD_WEIGHTS = f"""
WITH {MEASURED_ARCHIVE}, {TOP_KEYWORDS}
SELECT side, keyword, mentions / max(mentions) OVER (PARTITION BY side) AS weight
FROM top_keywords"""

RECOMMENDATIONS = f"""
WITH {MEASURED_ARCHIVE}, {TOP_KEYWORDS}, {_RULES}, {_best_app("scored_reviews")},
fired AS (
    SELECT rule_no, rule_id, list(keyword ORDER BY keyword) AS evidence, message
    FROM top_keywords JOIN rules USING (side) WHERE list_contains(triggers, keyword) GROUP BY ALL
    UNION ALL
    SELECT 6, 'best_app', [app_name],
        app_name || ' has the most favourable reviews: study what it does well.' FROM best
)
SELECT row_number() OVER (ORDER BY rule_no)::INTEGER AS line_no, rule_id, evidence, message
FROM fired"""

RECOMMENDATIONS_BY_APP = f"""
WITH {MEASURED_ARCHIVE}, {_top_keywords_by_app("row_id")}, {_RULES}
SELECT app_name, row_number() OVER (PARTITION BY app_name ORDER BY rule_no)::INTEGER AS line_no,
    rule_id, list(keyword ORDER BY keyword) AS evidence, message
FROM top_keywords JOIN rules USING (side) WHERE list_contains(triggers, keyword)
GROUP BY app_name, rule_no, rule_id, message"""

MONTHLY_COMPLAINT_TOPICS = f"""
WITH {MEASURED_ARCHIVE}
SELECT app_name, date_trunc('month', review_date)::DATE AS review_month, count(*) AS reviews,
    count(*) FILTER (polarity < -0.2) AS complaints,
    count(*) FILTER (polarity < -0.2 AND words && ['slow', 'lag']) AS about_performance,
    count(*) FILTER (polarity < -0.2 AND words && ['login', 'password']) AS about_authentication,
    count(*) FILTER (polarity < -0.2 AND words && ['update']) AS about_updates
FROM measured WHERE app_name IS NOT NULL AND review_date IS NOT NULL GROUP BY ALL"""

BIAS_CHECKS = f"""
WITH measures AS (SELECT {BIAS_MEASURES} FROM scored_reviews), {BIAS_CHECK_ROWS}
SELECT check_name, measured, threshold, fired FROM checks"""

BIAS_CHECKS_BY_APP = f"""
SELECT app_name, {BIAS_MEASURES},
    coalesce(one_star_share > 0.4, false) AS one_star_bias,
    coalesce(negative_share > 0.6, false) AS negative_bias,
    coalesce(mean_length < 50, false) AS short_text_bias
FROM scored_reviews WHERE app_name IS NOT NULL GROUP BY app_name"""

RATING_SHARE = """
SELECT rating, count(*) AS reviews, count(*) / sum(count(*)) OVER () AS share,
    avg(length(review_text)) FILTER (review_text <> '') AS mean_length
FROM scored_reviews WHERE rating IS NOT NULL GROUP BY rating"""

LABEL_SHARE = """
SELECT sentiment_label, count(*) AS reviews, count(*) / sum(count(*)) OVER () AS share
FROM scored_reviews WHERE sentiment_label IS NOT NULL GROUP BY sentiment_label"""

BOXPLOT_STATS = """
WITH scores AS (
    SELECT app_name, sentiment_score AS score FROM scored_reviews WHERE score IS NOT NULL
),
boxes AS (
    SELECT app_name, quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median,
        quantile_cont(score, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM scores GROUP BY app_name
)
SELECT app_name, count(*) AS scored, least(min(score) FILTER (score >= low), q1) AS whisker_low,
    q1, median, q3, greatest(max(score) FILTER (score <= high), q3) AS whisker_high,
    count(*) FILTER (score < low OR score > high) AS outliers
FROM scores JOIN boxes USING (app_name) GROUP BY app_name, q1, median, q3"""

RATING_COUNTS = """
WITH counts AS (
    SELECT app_name, rating, count(*) AS found FROM scored_reviews
    WHERE app_name IS NOT NULL AND rating IS NOT NULL GROUP BY ALL
),
bars AS (
    SELECT app_name, unnest((SELECT list(DISTINCT rating) FROM counts)) AS rating
    FROM (SELECT DISTINCT app_name FROM counts)
)
SELECT app_name, rating, coalesce(found, 0) AS reviews,
    reviews / sum(found) OVER (PARTITION BY app_name) AS share
FROM bars LEFT JOIN counts USING (app_name, rating)"""

SENTIMENT_TREND = """
SELECT app_name, rating, count(*) AS scored, avg(sentiment_score) AS mean_sentiment,
    mean_sentiment - 1.96 * stddev_samp(sentiment_score) / sqrt(scored) AS band_low,
    mean_sentiment + 1.96 * stddev_samp(sentiment_score) / sqrt(scored) AS band_high
FROM scored_reviews
WHERE app_name IS NOT NULL AND rating IS NOT NULL AND sentiment_score IS NOT NULL
GROUP BY app_name, rating"""


def _report(negation: bool) -> str:
    return f"""
WITH {SCORED}, {measured("scored", "file_name, record_no", "review_text", negation)},
{TOP_KEYWORDS},
{_RULES}, {_best_app("scored")}, measures AS (SELECT {BIAS_MEASURES} FROM scored), {BIAS_CHECK_ROWS}
SELECT side AS section, keyword_rank AS line_no, keyword AS item, mentions::DOUBLE AS value
FROM top_keywords
UNION ALL
SELECT 'recommendation', row_number() OVER (ORDER BY rule_no)::INTEGER, rule_id, NULL
FROM top_keywords JOIN rules USING (side) WHERE list_contains(triggers, keyword)
GROUP BY rule_no, rule_id
UNION ALL
SELECT 'best_app', 1, app_name, mean_sentiment FROM best
UNION ALL
SELECT 'bias', row_number() OVER (ORDER BY check_no)::INTEGER, check_name, measured
FROM checks WHERE fired"""


INSIGHTS_REPORT = _report(negation=False)
INSIGHTS_WITH_NEGATION = _report(negation=True)

END_TO_END_RUN = f"""
WITH {FIRST_ARRIVALS}, {measured("reviews", "ingest_seq", "content")},
{_top_keywords_by_app("ingest_seq")},
leaders AS (
    SELECT app_name, min(keyword) FILTER (side = 'driver') AS top_driver,
        min(keyword) FILTER (side = 'pain_point') AS top_pain_point
    FROM top_keywords WHERE keyword_rank = 1 GROUP BY app_name
)
SELECT app_name, sum(copies)::BIGINT AS fetched, count(*) AS loaded,
    avg(new_score) AS mean_sentiment, top_driver, top_pain_point
FROM measured LEFT JOIN leaders USING (app_name) GROUP BY ALL"""
