"""Generate text in synthetic languages and build test DataFrames from it."""

import random
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starsift.llm.tokens import resolve_vocabulary_path
from starsift.schemas import INT, LONG, STRING, schema
from tests.support import frame

DOCUMENTS_SCHEMA = schema(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)
LABELS_SCHEMA = schema(doc_id=LONG, quality=INT, toxic=INT)

_SYLLABLES = {
    "north": "th er on ing sh ea wh ble nd ly ou st".split(),
    "south": "é eau oi ment ier ç aux elle è pa vi que".split(),
    "east": "ст ов ни ка ря же по ль ща ди мы ту".split(),
}
WORDS = {
    language: [
        "".join(parts) for size in (2, 3) for parts in product(syllables, repeat=size)
    ]
    for language, syllables in _SYLLABLES.items()
}

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "score predicted lang_pred label count license notices fingerprint size copies target key row "
    "digest node class_id ids start length offset row_id shard _range n_rows weight dotted.name"
).split()


def make_prose(seed: int, n_words: int = 120, language: str = "north") -> str:
    rng = random.Random(f"{language} {seed}")
    words = rng.choices(WORDS[language], k=n_words)
    sentences = []
    while words:
        length = rng.randint(4, 14)
        sentences.append(
            " ".join(words[-length:]).capitalize() + rng.choice([". "] * 4 + [".\n"])
        )
        del words[-length:]
    return "".join(sentences).strip()


def make_low_quality_text(seed: int) -> str:
    """Return prose with one of four deliberate quality defects, chosen by the seed."""
    words = make_prose(seed, 40 + seed % 100).split()
    variants = (
        [word for word in words[:4] for _ in range(len(words) // 4)],
        [f"{word.upper()}!!" for word in words],
        [f"{word}###" for word in words],
        [f"{word} |" for word in words],
    )
    return " ".join(variants[seed % 4])


def make_document(
    doc_id: int | None, text: str | None, lang="north", source="web"
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


LONG_TEXT = make_prose(0, 150_000)

EDGE_CASE_ROWS = [
    make_document(1, make_prose(1)),
    make_document(1, make_prose(1)),
    make_document(2, make_prose(1), source="books"),
    make_document(3, None),
    make_document(4, ""),
    make_document(5, " \n\t"),
    make_document(6, LONG_TEXT),
    make_document(7, make_prose(7), lang=None, source=None),
    make_document(-8, "12 + 34 = 46 😀"),
    make_document(2**63 - 1, make_prose(9, language="east"), lang="east"),
    make_document(None, make_prose(10)),
    make_document(None, None, None, None),
]


def documents_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, DOCUMENTS_SCHEMA, rows)


def documents_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents_frame(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def labels_frame(
    spark: SparkSession, column: str, labels: list[int | None]
) -> DataFrame:
    return frame(
        spark,
        LABELS_SCHEMA,
        [{"doc_id": i, column: label} for i, label in enumerate(labels)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def reference_token_ids(vocabulary: str, texts: list[str | None]) -> list[list[int]]:
    """Encode each whole text directly with the tokenizer and append the EOS token id 2."""
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()
