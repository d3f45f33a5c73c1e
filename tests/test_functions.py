"""Tests comparing column expressions with plain Python on hand-picked and randomly generated text."""

import csv
import io
import json
import random
import re
from datetime import date

import pytest
import regex
from pyspark.sql import functions as F

from starsift.functions import casts, json_lines, naming, text, times
from starsift.schemas import STRING, schema
from tests.support import at, frame


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values: list) -> list:
        df = frame(spark, schema(value=STRING), [{"value": value} for value in values])
        return (
            df.select(expression(F.col("value")).alias("result"))
            .toArrow()[0]
            .to_pylist()
        )

    return evaluate_expression


def random_texts(fragments, count: int = 3000, max_fragments: int = 14) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


PROSE = random_texts(
    [*"aZ_9½ጥéÉİß\u0301\u200b😀𝐛-,'  \t\n\x85\xa0\u3000", "the", "Bank", "good"]
)


def python_words(prose: str) -> list[str]:
    normalized = regex.sub(r"[^\p{L}\p{N}_\p{White_Space}]", "", prose.lower())
    return regex.findall(r"\P{White_Space}+", normalized)


@pytest.mark.parametrize(
    ("expression", "in_python"),
    [
        (text.words, python_words),
        (text.latin_words, lambda prose: re.findall("[a-z]{3,}", prose.lower())),
        (text.strip, str.strip),
        (text.has_text, lambda prose: bool(prose.strip())),
        (text.text_length, lambda prose: len(prose) or None),
        (naming.slug, lambda prose: re.sub(r"\W", "_", prose)),
    ],
)
def test_text_functions_match_python(evaluate, expression, in_python):
    assert evaluate(expression, PROSE) == [in_python(prose) for prose in PROSE]


def test_keywords_exclude_short_words_and_stop_words(evaluate):
    texts = ["The e-mail of THIS bank is slow,slow", "ጥሩ መተግበሪያ\u00a0nan", None]
    assert evaluate(text.keywords, texts) == [
        ["email", "slowslow"],
        ["መተግበሪያ", "nan"],
        [],
    ]


def test_bigrams_skip_single_character_tokens(evaluate):
    actual = evaluate(
        lambda value: text.terms(F.split(value, " ")), ["go i go on", "go", "i"]
    )
    assert actual == [["go", "go", "on", "go go", "go on"], ["go"], []]


@pytest.mark.parametrize(
    ("expression", "readable", "unreadable"),
    [
        (
            casts.decimal_number,
            {"4.": 4, "-.5e1": -5},
            ["NaN", "1e999", "1d", " 3", "3\n", "٣", ""],
        ),
        (
            casts.whole_number,
            {"4.7": 4, "-2.9": -2, "+1E1": 10},
            ["4/5", "0x10", "1e10", None],
        ),
        (
            casts.iso_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-1-1", "2024", "2024-01-01 10:00:00", "0000-01-01"],
        ),
        (
            casts.iso_time,
            {
                "2024-03-01 01:00:00": at("2024-03-01 01:00"),
                "2024-03-01T01:00:00+03:00": at("2024-02-29 22:00"),
            },
            [
                "2024-03-01 24:00:00",
                "2024-03-01 01:00:60",
                "2024-03-01 01:00:00 UTC",
                "now",
            ],
        ),
        (
            naming.export_time,
            {"A_reviews_20240229_235959.csv": at("2024-02-29 23:59:59")},
            ["_reviews_20240101_000000.csv", "A_reviews_20241301_000000.csv", "A.csv"],
        ),
    ],
)
def test_parsers_accept_only_exact_format(evaluate, expression, readable, unreadable):
    expected = [*readable.values(), *[None] * len(unreadable)]
    assert evaluate(expression, [*readable, *unreadable]) == expected


def test_dates_and_run_timestamps_use_utc(evaluate):
    instants = ["1969-12-31T23:59:59.5Z", "2024-09-28T14:30:00Z"]
    dates = evaluate(lambda value: times.utc_date(value.cast("timestamp")), instants)
    timestamps = evaluate(
        lambda value: times.format_run_timestamp(value.cast("timestamp")), instants
    )
    assert dates == [date(1969, 12, 31), date(2024, 9, 28)]
    assert timestamps == ["19691231_235959", "20240928_143000"]


def reference_csv_rows(content: str) -> list[list[str] | None]:
    """Parse CSV text with the standard library, returning None for a row with an unclosed quote.

    An unclosed quote is detected because it consumes the appended sentinel line.
    """
    *rows, last_row = filter(
        None, csv.reader(io.StringIO(f"{content}\nEND", newline=""))
    )
    return rows if last_row == ["END"] else [*rows, None]


def reference_key_types(line: str) -> dict | None:
    type_names = {
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
        type(None): "null",
    }
    try:
        parsed = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    return {key: type_names.get(type(value), "number") for key, value in parsed.items()}


def fuzz_json_objects(count: int = 4000) -> list[str]:
    """Generate JSON objects, some with duplicate keys and about half with one random mutation."""
    rng = random.Random(2)
    keys = ['"a"', '"A"', '""', '"\\u0061"', '"q\\""', '"line_end"']
    values = [
        "1",
        "-2.5e3",
        '"5"',
        '"\\\\"',
        '""',
        "null",
        "true",
        '[{"a":1}]',
        '{"a":[]}',
    ]
    mutations = [*"{}[],:\"\\' \t0", "NaN", "}{", "},{", "//", ""]
    lines = []
    for _ in range(count):
        members = (
            f"{rng.choice(keys)}:{rng.choice(values)}" for _ in range(rng.randint(0, 3))
        )
        line = "{" + ",".join(members) + "}"
        offset = rng.randint(0, len(line))
        mutated = (
            line[:offset] + rng.choice(mutations) + line[offset + rng.randint(0, 1) :]
        )
        lines.append(rng.choice([line, mutated]))
    return lines


def test_json_parsing_matches_python(evaluate):
    lines = fuzz_json_objects()
    expected = [reference_key_types(line) for line in lines]
    actual = evaluate(
        lambda line: F.map_from_entries(json_lines.key_types(line)), lines
    )
    is_object = evaluate(
        lambda line: json_lines.parse_object(line, "a: string").isNotNull(), lines
    )
    assert [None if pairs is None else dict(pairs) for pairs in actual] == expected
    assert is_object == [members is not None for members in expected]
