"""Generate a small edge-case dataset. All names, texts and malformed records are synthetic.

Values are sampled from short lists with a fixed seed, so nulls, ties and duplicates are frequent.
To simulate key skew, a third of the rows in each review table share one review ID.
"""

import csv
import io
import json
import random
from datetime import date, timedelta
from pathlib import Path

from starsift.schemas import EXPORT_HEADERS, TABLES
from tests.support import at, write_table

APPS = {
    "app.alpha": "Alpha Bank",
    "app.alpha2": "Alpha-Bank",
    "app.quoted": 'The "Q", 24/7',
    "app.ethiopic": "ባንክ Crédit",
    "app.silent": "Silent Bank",
}
LEXICON = {
    "good": 0.7,
    "easy": 0.4,
    "simple": 0.3,
    "fine": 0.2,
    "okay": 0.1,
    "plain": 0.0,
    "meh": -0.2,
    "slow": -0.3,
    "bad": -0.7,
    "ጥሩ": 0.8,
    "email": -1.0,
}
LEMMAS = {
    "apps": "app",
    "went": "go",
    "worse": "bad",
    "bad": "ill",
    "mine": "i",
    "these": "the",
}
STOP_WORDS = ["the", "and", "very", "not"]
TEXTS = [
    None,
    "",
    " ",
    "\t\u00a0\n",
    "NA",
    "nan",
    "null",
    "None",
    "😀",
    "good",
    "GOOD good Good service",
    "fine",
    "meh",
    "okay simple",
    "plain",
    "  easy support, simple apps \u2003",
    "not good. Never\nbad; no, not slow",
    "slow,slow login and bad password",
    "bad update\r\nworse e-mail lag",
    'He said "very slow" \\ these went bad\\',
    '"',
    "ጥሩ ጥሩ መተግበሪያ",
    "cafe\u0301 café good\u00a0zero\u200bwidth",
    "𝐛𝐨𝐥𝐝 ｗｉｄｅ good snake_case 12345 ½",
    "mine",
    "#good mine transfer, mine",
    "slow transfer " * 900 + "good ending",
]
REVIEW_IDS = [None, "", " ", "r", "R", "r ", *(f"r{number}" for number in range(150))]
LABELS = [None, "", "positive", "NEUTRAL", *["POSITIVE", "NEGATIVE"] * 4]
SCORES = [None, -1.0, 1.0, 0.0, 1e-7, 0.5, -0.5, 0.91, 0.92, 0.95, 0.97, 0.98, 0.99]
APP_NAMES = [None, "", "Alpha Bank ", "alpha bank", *list(APPS.values())[:-1] * 3]

HEADER = ",".join(EXPORT_HEADERS.values())
SCORED_HEADER = f"{HEADER},sentiment_score,sentiment_label"
EDGE_CASE_FILES = {
    "empty_reviews_20240101_000000": "",
    "only_line_ends": "\n\r\n",
    "header_only_reviews_20240101_000000": HEADER,
    "open_quote_reviews_20240101_000000": f'{HEADER}\nA,1,2024-01-01,"never closed\n',
    "too_wide": "Rating,Review Text\n1,good\n2,bad,extra\n",
    "no_text": "Bank/App Name,Rating\nA,5\n",
    "no_rating": "Bank/App Name,Review Text\nAlpha Bank,good transfer\n",
    "lower_case": "bank/app name,rating,review text\nA,5,good\n",
    "Named_reviews_x_reviews_20240102_030405": "Review Text,Rating\r\ngood,5\r\n\r\nbad, 3 \r\n",
    "Named_reviews_x_reviews_20240230_030405": "Review Text,Rating\nslow,4/5\neasy,4.7",
    "_reviews_20240101_000000": "Review Text,Rating\ngood,1e0\nbad,1e999\n",
    "marked": '\ufeff"Rating",Review Text,Bank/App Name\n-2.9,a 5" screen,New Bank\n',
    "twice": "Rating,Review Text,Rating,Bank/App Name\n1,first counts,5,New Bank\n",
    "short": f'{SCORED_HEADER}\nAlpha Bank\nAlpha Bank,,2024-02-30,"",,,NaN\n',
    "nameless": f'{SCORED_HEADER}\n,5,2024-1-1,good,x,s,0.5,POSITIVE\n""\n',
    "long_label": f"{SCORED_HEADER}\nLost Bank,5,,good,x,s,0.5,{'L' * 21}\n",
    "long_source": f"{SCORED_HEADER}\nLost Bank,5,,good,x,{'s' * 51},0.5,POSITIVE\n",
    "just_fits": f"{SCORED_HEADER}\n{'😀' * 100},abc,,good,x,{'s' * 50},1e999,{'L' * 20}\n",
}
EDGE_CASE_LINES = [
    "",
    " \t",
    "<html>502 Bad Gateway</html>",
    '{"app_id": "app.alpha", "content": "cut off',
    '[{"app_id": "app.alpha"}]',
    '{"app_id": "app.alpha"} {"app_id": "app.alpha"}',
    '{"app_id": "app.alpha"}, {"app_id": "app.alpha"}',
    '{"app_id": "app.alpha"}]',
    "{'app_id': 'app.alpha'}",
    "null",
    "7",
    '"text"',
    "{}",
    '{"app_id": 7}',
    '{"app_id": null, "flag": true, "tags": [1]}',
    '{"APP_ID": "app.alpha"}',
    '{"reply": {"app_id": "app.alpha", "content": "nested"}}',
    ' {"app_id": "app.alpha", "Content": "other case", "reply": {"score": 1}} ',
    '{"\\u0061pp_id": "app.quoted", "content": "\\ud83d\\ude00 \\"x\\""}',
]
LANDED_SCORES = [None, 5, 4.7, -1.5, "5", "1e0", "abc", " 3", "", True, [5]]
LANDED_TIMES = [
    None,
    "2024-03-01 23:30:00",
    "2024-03-01T23:30:00Z",
    "2024-03-01T01:30:00+03:00",
    "2024-03-01 23:30:00-05:30",
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00:00.5",
    "2024-03-01",
    1709335800,
]


def write_edge_case_tables(data_dir: Path) -> None:
    choice = random.Random(7).choice
    tables = {
        "raw_reviews": _raw_reviews(choice),
        "landed_lines": _landed_lines(choice),
        "export_files": _files(choice, ".csv"),
        "scored_files": _files(choice, "_cleaned.csv"),
        "scored_reviews": _scored_reviews(choice, 600),
        "stored_reviews": _stored_reviews(choice),
        "banks": [
            {"id": 9, "name": "Alpha Bank", "country": "Kenya"},
            {"id": 3, "name": "Alpha Bank", "website": "https://alpha.example"},
            {"id": 4, "name": "alpha bank", "country": "Ethiopia"},
            {"id": 5, "name": APPS["app.quoted"], "country": "Ethiopia"},
            {"id": 6, "name": "Bank Without Reviews"},
        ],
        "store_apps": [
            {"app_id": app_id, "app_name": name} for app_id, name in APPS.items()
        ],
        "polarity_lexicon": [
            {"term": term, "polarity": value} for term, value in LEXICON.items()
        ],
        "word_lemmas": [
            {"surface": word, "lemma": lemma} for word, lemma in LEMMAS.items()
        ],
        "stop_words": [{"word": word} for word in STOP_WORDS],
    }
    for name, rows in tables.items():
        random.Random(name).shuffle(rows)
        write_table(data_dir / f"{name}.parquet", TABLES[name], rows)


def _raw_reviews(choice) -> list[dict]:
    fetch_times = [
        at("2024-01-31 23:59:59"),
        at("2024-02-01 00:00:00"),
        at("2024-04-07 02:30:00.5"),
    ]
    week = timedelta(hours=168)
    review_times = [
        None,
        at("1969-12-31 23:59:59.5"),
        fetch_times[0] - week,
        fetch_times[1] - week,
        *fetch_times,
    ]
    rows = [
        {
            "ingest_seq": 7 * i - 50,
            "review_id": choice(REVIEW_IDS),
            "app_id": choice(["app.unlisted", *list(APPS)[:-1]]),
            "lang": choice([None, "EN", "en-GB", *["en"] * 9]),
            "country": choice([None, "ke", *["et"] * 9]),
            "content": choice(TEXTS),
            "score": choice([None, 0, 1, 1, 2, 3, 4, 5, 5]),
            "reviewed_at": choice(review_times),
            "fetched_at": choice(fetch_times),
            "thumbs_up": choice([None, 0, 0, 7]),
            "app_version": choice([None, "", "1.9", "1.10"]),
        }
        for i in range(1200)
    ]
    for row in rows[::3]:
        row.update(
            app_id="app.alpha",
            review_id="hot",
            score=5,
            reviewed_at=choice([None, fetch_times[0]]),
        )
        row.update(content=choice(["good", " good ", "bad"]))
    return rows


def _scored_reviews(choice, num_rows: int) -> list[dict]:
    review_dates = [
        None,
        date(2023, 12, 31),
        *(date(2024, month, 9) for month in (1, 2, 4, 5, 6, 9)),
    ]
    rows = [
        {
            "row_id": 3 * i - 9,
            "app_name": choice(APP_NAMES),
            "rating": choice([None, 0, 1, 1, 1, 2, 3, 4, 5, 9]),
            "review_date": choice(review_dates),
            "review_text": choice(TEXTS),
            "review_id": choice(REVIEW_IDS),
            "source": choice([None, "", "Google Play Store"]),
            "sentiment_score": choice(SCORES),
            "sentiment_label": choice(LABELS),
        }
        for i in range(num_rows)
    ]
    for row in rows[::3]:
        row.update(app_name="Alpha Bank", review_id="hot")
    rows[1].update(app_name="One Review", rating=5, sentiment_score=0.25)
    rows[2].update(
        app_name="Never Scored", rating=2, sentiment_score=None, sentiment_label=None
    )
    return rows


def _stored_reviews(choice) -> list[dict]:
    rows = [
        {
            "id": 11 * i,
            "bank_id": choice([3, 4, 5, 9, 10, 11]),
            "review_id": choice([None] * 30 + REVIEW_IDS),
            "review_text": choice(TEXTS[1:]),
            "rating": choice([None, 0.0, 1.0, 3.5, 5.0]),
            "sentiment_score": choice([None, None, 0.5, 1.0]),
            "sentiment_label": choice([None, "POSITIVE"]),
            "created_at": choice(
                [None, at("2024-05-01 12:00:00"), at("2024-06-01 12:00:00")]
            ),
        }
        for i in range(300)
    ]
    for row in rows[::3]:
        row.update(bank_id=choice([3, 9]), review_id="hot")
    return rows


def _landed_lines(choice) -> list[dict]:
    records = (
        {
            "reviewId": choice(REVIEW_IDS[:9]),
            "app_id": choice(["", "app.unlisted", *APPS]),
            "content": choice(TEXTS),
            "score": choice(LANDED_SCORES),
            "at": choice(LANDED_TIMES),
        }
        for _ in range(200)
    )
    lines = [
        *EDGE_CASE_LINES * 2,
        *(json.dumps(r, ensure_ascii=choice([True, False])) for r in records),
    ]
    rows = [
        {"file_name": choice(["a.jsonl", "b.jsonl"]), "raw_line": line}
        for line in lines
    ]
    return [*rows, {"file_name": "failed.jsonl", "raw_line": "timeout"}]


def _files(choice, suffix: str) -> list[dict]:
    bodies = {f"{stem}{suffix}": body for stem, body in EDGE_CASE_FILES.items()}
    for day, line_end in enumerate(["\n", "\r\n", "\n"], start=1):
        body = io.StringIO(newline="")
        body.write(SCORED_HEADER + line_end)
        records = (
            list(row.values())[1:]
            for row in _scored_reviews(choice, 60)
            if row["app_name"]
        )
        csv.writer(body, lineterminator=line_end).writerows(records)
        bodies[f"Alpha_Bank_reviews_2024010{day}_120000{suffix}"] = body.getvalue()
    bodies[f"leftover{suffix}.tmp"] = f"{HEADER}\nA,5,2024-01-01,good,x,s\n"
    return [{"file_name": name, "body": body} for name, body in bodies.items()]
