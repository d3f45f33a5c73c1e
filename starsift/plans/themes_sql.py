"""DuckDB SQL equivalents of the ``plans.themes`` queries that do not involve clustering."""

from starsift.plans.sql_parts import cell, csv_folder, has_column

_DOCUMENTS = """
found AS (
    SELECT row_id, app_name, unnest(runs) AS word, generate_subscripts(runs, 1) AS place
    FROM (SELECT *, regexp_extract_all(lower(review_text), '[a-z]+') AS runs FROM scored_reviews)
),
documents AS (
    SELECT row_id, app_name, list(coalesce(lemma, word) ORDER BY place) AS tokens
    FROM found ANTI JOIN stop_words USING (word) LEFT JOIN word_lemmas ON surface = word
    WHERE length(word) > 2 GROUP BY row_id, app_name
)"""


def _weights(corpus: str, vocabulary_size: int) -> str:
    """Build the ``counts``, ``vocabulary`` and ``weights`` CTEs, grouped by ``corpus``."""
    return f"""{_DOCUMENTS},
singles AS (
    SELECT corpus, row_id, unnest(kept) AS term, unnest(kept[2:]) AS next_term
    FROM (
        SELECT {corpus} AS corpus, row_id, list_filter(tokens, lambda t: length(t) >= 2) AS kept
        FROM documents
    )
),
frequencies AS (
    SELECT corpus, row_id, term, count(*) AS times
    FROM (SELECT corpus, row_id, unnest([term, term || ' ' || next_term]) AS term FROM singles)
    WHERE term IS NOT NULL GROUP BY ALL
),
counts AS (
    SELECT corpus, term, sum(times)::BIGINT AS occurrences, count(*) AS documents
    FROM frequencies GROUP BY ALL
),
sizes AS (SELECT {corpus} AS corpus, count(*) AS size FROM documents GROUP BY ALL),
vocabulary AS (
    SELECT corpus,
        row_number() OVER (PARTITION BY corpus ORDER BY occurrences DESC, term)::INTEGER
            AS term_rank,
        term, occurrences, documents, ln((1 + size) / (1 + documents)) + 1 AS idf
    FROM counts JOIN sizes USING (corpus) QUALIFY term_rank <= {vocabulary_size}
),
weights AS (
    SELECT corpus, row_id, term,
        times * idf / sqrt(sum((times * idf) ** 2) OVER (PARTITION BY row_id)) AS weight
    FROM frequencies JOIN vocabulary USING (corpus, term)
)"""


_TOP_TERMS = """
top_terms AS (
    SELECT corpus,
        row_number() OVER (PARTITION BY corpus ORDER BY round(sum(weight), 6) DESC, term)::INTEGER
            AS term_rank,
        term, sum(weight) AS score
    FROM weights GROUP BY corpus, term QUALIFY term_rank <= 10
)"""

CLEAN_THEME_TEXT = f"""
WITH {_DOCUMENTS}
SELECT row_id, array_to_string(tokens, ' ') AS cleaned_text, len(tokens)::INTEGER AS token_count
FROM documents"""

NGRAM_COUNTS = f"""
WITH {_weights("'all'", 500)}
SELECT term, if(contains(term, ' '), 2, 1) AS gram_size, occurrences, documents FROM counts"""

TFIDF_VOCAB = f"WITH {_weights("'all'", 500)} SELECT * EXCLUDE (corpus) FROM vocabulary"

TFIDF_WEIGHTS = (
    f"WITH {_weights("'all'", 500)} SELECT row_id, term, weight FROM weights"
)

TFIDF_TOP_TERMS = f"""
WITH {_weights("'all'", 100)}, {_TOP_TERMS} SELECT term_rank, term, score FROM top_terms"""

TFIDF_TOP_TERMS_BY_APP = f"""
WITH {_weights("app_name", 100)}, {_TOP_TERMS}
SELECT corpus AS app_name, term_rank, term, score FROM top_terms"""

# The records that ``theme_job`` cleans and clusters.
RECORDS_WITH_AN_APP = f"""
WITH {csv_folder("export_files", ".csv")}
SELECT file_name,
    if({has_column("Bank/App Name")}, {cell("Bank/App Name")},
        split_part(file_name, '_reviews_', 1)) AS app_name,
    {cell("Review ID")} AS review_id, {cell("Review Text")} AS review_text
FROM records WHERE app_name IS NOT NULL"""
