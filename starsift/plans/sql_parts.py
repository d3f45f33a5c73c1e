"""DuckDB SQL fragments shared by the ``*_sql`` modules.

They deliberately avoid the library's own constants and expressions, so that a bug in those
cannot go undetected by affecting both the actual and the expected result of a test.
"""

SPACE = r"\s\x{0B}\x{85}\p{Z}"
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace(coalesce({text}, ''), '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def is_number(text: str) -> str:
    return f"coalesce(regexp_full_match({text}, '{DECIMAL}'), false)"


def number(text: str) -> str:
    value = f"try_cast({text} AS DOUBLE)"
    return f"if({is_number(text)} AND isfinite({value}), {value}, NULL)"


def parse_int(text: str) -> str:
    return f"try_cast(trunc({number(text)}) AS INTEGER)"


def parse_date(text: str) -> str:
    return rf"if(regexp_full_match({text}, '\d{{4}}-\d\d-\d\d'), try_cast({text} AS DATE), NULL)"


def words(text: str) -> str:
    normalized = (
        rf"regexp_replace(lower(coalesce({text}, '')), '[^\pL\pN_{SPACE}]', '', 'g')"
    )
    return f"regexp_extract_all({normalized}, '[^{SPACE}]+')"


def keywords(tokens: str) -> str:
    return f"""list_filter({tokens}, lambda w: length(w) > 2 AND w NOT IN
        ('the', 'and', 'for', 'with', 'from', 'this', 'that', 'its', 'app', 'bank', 'banking'))"""


def measured(source: str, key: str, text: str, negation: bool = False) -> str:
    """Build the ``measured`` CTE: the source plus its words, polarity, side and lexicon sentiment."""
    sign = "if(word_before IN ('no', 'not', 'never'), -1, 1)" if negation else "1"
    return f"""
worded AS (SELECT *, {words(text)} AS words FROM {source}),
matches AS (
    SELECT {key}, count(*) AS matches, round(avg({sign} * polarity), 9) AS mean_value
    FROM (
        SELECT {key}, unnest(words) AS term, unnest(list_prepend('', words)) AS word_before
        FROM worded
    ) JOIN polarity_lexicon USING (term)
    GROUP BY ALL
),
measured AS (
    SELECT worded.*,
        coalesce(matches, 0)::INTEGER AS matched_words,
        coalesce(mean_value, 0) + 0.0 AS polarity,
        CASE WHEN polarity > 0.2 THEN 'driver' WHEN polarity < -0.2 THEN 'pain_point' END AS side,
        if({strip_whitespace(text)} = '', NULL, if(polarity >= 0, 'POSITIVE', 'NEGATIVE')) AS new_label,
        CASE new_label WHEN 'POSITIVE' THEN (polarity + 1) / 2
            WHEN 'NEGATIVE' THEN (polarity - 1) / 2 END AS new_score
    FROM worded LEFT JOIN matches USING ({key})
)"""


MEASURED_ARCHIVE = measured("scored_reviews", "row_id", "review_text")
MEASURED_RECORDS = measured("raw_reviews", "ingest_seq", "content")


def summary(source: str, score: str, label: str) -> str:
    return f"""
SELECT app_name, rating, count({score}) AS review_count, avg({score}) AS mean_sentiment,
    stddev_samp({score}) AS std_sentiment, min({score}) AS min_sentiment,
    max({score}) AS max_sentiment,
    100.0 * count(*) FILTER ({label} = 'POSITIVE') / count(*) AS percent_positive
FROM {source} WHERE app_name IS NOT NULL AND rating IS NOT NULL GROUP BY ALL"""


# Defines the ``top_keywords`` CTE from ``measured``.
TOP_KEYWORDS = f"""
top_keywords AS (
    SELECT side,
        row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, keyword)::INTEGER
            AS keyword_rank,
        keyword, count(*) AS mentions
    FROM (SELECT side, unnest({keywords("words")}) AS keyword FROM measured WHERE side IS NOT NULL)
    GROUP BY side, keyword QUALIFY keyword_rank <= 10
)"""

# Two variants of the ``reviews`` CTE: each listed app's latest 400 records, deduplicated, or the
# first ingested record of each of its reviews.
NEWEST_REVIEWS = """
newest AS (
    SELECT *, row_number() OVER (
        PARTITION BY app_id ORDER BY reviewed_at DESC NULLS LAST, ingest_seq) AS place
    FROM raw_reviews JOIN store_apps USING (app_id)
    WHERE lang = 'en' AND country = 'et' QUALIFY place <= 400
),
reviews AS (
    SELECT *, coalesce(score, 0) AS rating FROM newest
    QUALIFY place = min(place) OVER (PARTITION BY app_id, review_id)
)"""
FIRST_ARRIVALS = """
reviews AS (
    SELECT *, coalesce(score, 0) AS rating, count(*) OVER same_review AS copies
    FROM raw_reviews JOIN store_apps USING (app_id)
    WINDOW same_review AS (PARTITION BY app_id, review_id)
    QUALIFY ingest_seq = min(ingest_seq) OVER same_review
)"""

# Defines the ``lines`` CTE: every landed line with its JSON object, if valid, and the typed fields.
PARSED_LINES = rf"""
objects AS (
    SELECT file_name, raw_line,
        CASE WHEN json_valid(raw_line) THEN if(json_type(raw_line) = 'OBJECT', raw_line, NULL) END
            AS object
    FROM landed_lines
),
fields AS (
    SELECT *, if(json_type(object, '$.app_id') = 'VARCHAR', object ->> 'app_id', NULL) AS app_id,
        object ->> 'reviewId' AS review_id, object ->> 'content' AS content,
        object ->> 'score' AS score_text, object ->> 'at' AS time_text,
        if(length(time_text) = 19, time_text || 'Z', time_text) AS zoned_text
    FROM objects
),
lines AS (
    SELECT *, {is_number("score_text")} AS has_score, coalesce({parse_int("score_text")}, 0) AS rating,
        CASE WHEN regexp_full_match(
            time_text, '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?')
        THEN {to_utc("try_cast(zoned_text AS TIMESTAMPTZ)")}
        END AS reviewed_at
    FROM fields
)"""


def csv_folder(table: str, suffix: str) -> str:
    """Build the CTEs ``files`` (header, records, broken) and ``records`` (cells of valid files)."""
    return rf"""
pieces AS (
    SELECT file_name, unnest(found) AS piece, generate_subscripts(found, 1) AS piece_no
    FROM (
        SELECT file_name, regexp_extract_all(
            regexp_replace(body, '^\x{{FEFF}}', '') || chr(10),
            '"(?:[^"]|"")*$|(?:"(?:[^"]|"")*")?[^,\n]*[,\n]') AS found
        FROM {table} WHERE ends_with(file_name, '{suffix}')
    )
),
cut AS (
    SELECT *, regexp_full_match(piece, '"(?:[^"]|"")*') AS is_open,
        regexp_extract(regexp_replace(piece, '(,|\r?\n)$', ''),
            '(?s)^(?:"((?:[^"]|"")*)")?(.*)$', ['inside', 'outside']) AS parts,
        count(*) FILTER (ends_with(piece, chr(10))) OVER (PARTITION BY file_name ORDER BY piece_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record_no
    FROM pieces
),
csv_rows AS (
    SELECT file_name, record_no, bool_or(is_open) AS is_open,
        list(nullif(replace(parts.inside, '""', '"') || parts.outside, '') ORDER BY piece_no)
            AS cells
    FROM cut GROUP BY ALL
    HAVING count(*) > 1 OR min(piece) NOT IN (chr(10), chr(13) || chr(10))
),
files AS (
    SELECT file_name, arg_min(cells, record_no) AS header, min(record_no) AS header_no,
        count(record_no) - 1 AS records,
        coalesce(bool_or(is_open) OR max(len(cells)) > len(arg_min(cells, record_no)), true)
            AS broken
    FROM {table} LEFT JOIN csv_rows USING (file_name)
    WHERE ends_with(file_name, '{suffix}') GROUP BY file_name
),
records AS (
    SELECT file_name, record_no, header, cells FROM csv_rows JOIN files USING (file_name)
    WHERE NOT broken AND record_no > header_no
)"""


def cell(name: str) -> str:
    return f"cells[list_position(header, '{name}')]"


def has_column(name: str) -> str:
    return f"list_contains(header, '{name}')"


# Defines the ``exported`` CTE: the typed records of the exports that can be scored.
EXPORTED = f"""{csv_folder("export_files", ".csv")},
exported AS (
    SELECT file_name, record_no,
        if({has_column("Bank/App Name")}, {cell("Bank/App Name")},
            split_part(file_name, '_reviews_', 1)) AS app_name,
        coalesce({parse_int(f"trim({cell('Rating')}, ' ')")}, 0) AS rating,
        {parse_date(cell("Date"))} AS review_date, coalesce({cell("Review Text")}, '') AS review_text,
        {cell("Review ID")} AS review_id, {cell("Source")} AS source
    FROM records WHERE {has_column("Review Text")} AND {has_column("Rating")}
)"""

# Defines the ``scored`` CTE: the typed records of the scored folder.
SCORED = f"""{csv_folder("scored_files", "_cleaned.csv")},
scored AS (
    SELECT file_name, record_no, {cell("Bank/App Name")} AS app_name,
        {parse_int(cell("Rating"))} AS rating, {parse_date(cell("Date"))} AS review_date,
        {cell("Review Text")} AS review_text, {cell("Review ID")} AS review_id,
        {cell("Source")} AS source, {number(cell("sentiment_score"))} AS sentiment_score,
        {cell("sentiment_label")} AS sentiment_label
    FROM records
)"""
