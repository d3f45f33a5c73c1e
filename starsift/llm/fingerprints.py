"""Document fingerprints built from the phrase hashes of a locally consistent parse."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import let
from starsift.llm.characters import chunk_texts
from starsift.llm.phrases import parse

SIGNATURES = 128
# Shorter phrases are shared by unrelated texts of the same language.
MIN_PHRASE_CHARS = 8


def fingerprint(
    text: Column | str, sketch_size: int = SIGNATURES, min_chars: int = MIN_PHRASE_CHARS
) -> Column:
    """Return the text's ``sketch_size`` smallest phrase hashes as hex strings joined by "-".

    Phrases at any level qualify if they have at least ``min_chars`` code points; the full text
    always qualifies. The smallest hashes form a uniform sample (a bottom-k sketch), so a shared
    passage is sampled consistently regardless of its position. Identical texts have identical
    fingerprints. Null or empty text yields an empty string.
    """

    @F.arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        results = (
            _compute_fingerprints(chunk, sketch_size, min_chars)
            for chunk in chunk_texts(texts)
        )
        return pa.array([value for result in results for value in result], pa.string())

    return fingerprint_udf(text)


def with_fingerprint(documents: DataFrame) -> DataFrame:
    """Add or replace the ``fingerprint`` column. Preserves all rows and does not shuffle."""
    return documents.withColumn("fingerprint", fingerprint("text"))


def estimate_jaccard_similarity(
    left: Column | str, right: Column | str, sketch_size: int = SIGNATURES
) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    Returns 1 for identical fingerprints, including two empty ones, and null if either is null.
    """

    def estimate_similarity(pair: Column) -> Column:
        def compute_overlap(union_sketch: Column) -> Column:
            intersection = F.array_intersect(
                F.array_intersect(pair[0], pair[1]), union_sketch
            )
            return F.array_size(intersection) / F.array_size(union_sketch)

        return let(
            F.slice(F.sort_array(F.array_union(pair[0], pair[1])), 1, sketch_size),
            compute_overlap,
        )

    return let(F.array(F.split(left, "-"), F.split(right, "-")), estimate_similarity)


def extract_phrase_spans(documents: DataFrame, min_chars: int = 64) -> DataFrame:
    """Return one row per phrase of at least ``min_chars`` code points.

    The columns are ``doc_id``, ``level``, ``start``, ``length`` and ``name`` (the phrase hash),
    with positions in code points. Equal hashes indicate equal substrings, so grouping by ``name``
    finds passages shared across documents. Null and short texts produce no rows; duplicate input
    rows produce duplicate spans.
    """

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"]
            for chunk in chunk_texts(batch["text"]):
                for level_number, level in enumerate(parse(chunk), 1):
                    columns = {
                        "doc_id": ids.take(level.text),
                        "level": np.full(len(level.text), level_number, np.int32),
                        "start": level.starts(),
                        "length": level.length.astype(np.int64),
                        "name": level.name.view(np.int64),
                    }
                    yield pa.record_batch(columns).filter(level.length >= min_chars)
                ids = ids[len(chunk) :]

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        extract_spans, "doc_id long, level int, start long, length long, name long"
    )


def _compute_fingerprints(
    texts: Sequence[str], sketch_size: int, min_chars: int
) -> Iterator[str]:
    min_lengths = np.minimum([len(text) for text in texts], min_chars)
    keys = [np.zeros(0, np.int64)]
    for level in parse(texts):
        phrases = level.where(np.flatnonzero(level.length >= min_lengths[level.text]))
        keys.append(
            phrases.text.astype(np.int64) << 32
            | (phrases.name >> np.uint64(32)).view(np.int64)
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    for start, end in pairwise(np.searchsorted(keys, np.arange(len(texts) + 1) << 32)):
        yield keys[start:end][:sketch_size].astype(">u4").tobytes().hex("-", 4)
