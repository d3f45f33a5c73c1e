"""Test the helpers shared by several corpus operators."""

from collections import Counter

import pyarrow as pa
import pytest

from starsift.llm.characters import chunk_texts
from starsift.llm.fingerprints import fingerprint
from starsift.llm.id_ranges import with_id_range
from tests.support import collect_sorted


def test_chunks_are_bounded_and_never_split_a_text():
    texts = ["é" * 3000, None, *(["word " * 20] * 100), "", "end"]
    chunks = list(chunk_texts(pa.chunked_array([texts[:7], texts[7:]]), size=2048))
    assert sum(chunks, []) == [text or "" for text in texts]
    assert (
        chunks[0] == texts[:1]
        and max(len("".join(chunk)) for chunk in chunks[1:]) <= 2148
    )


def test_invalid_utf8_is_treated_as_the_replacement_character(spark):
    # The first text deliberately contains invalid UTF-8.
    texts = spark.sql("SELECT explode(array(string(X'61FF62'), 'a\ufffdb')) AS text")
    assert (
        len(set(collect_sorted(texts.select(fingerprint("text").alias("print"))))) == 1
    )


@pytest.mark.parametrize("ranges", [1, 5])
def test_id_ranges_are_ordered_and_balanced_for_skewed_ids(spark, ranges):
    documents = spark.range(-300, 700).selectExpr(
        "nullif(id * id * id, 0) AS doc_id", "0 AS part"
    )
    range_ids = [
        range_id
        for _, range_id in collect_sorted(with_id_range(documents, "part", ranges))
    ]
    assert range_ids == sorted(range_ids)
    assert Counter(range_ids) == pytest.approx(
        dict.fromkeys(range(ranges), 1000 / ranges), abs=45
    )
