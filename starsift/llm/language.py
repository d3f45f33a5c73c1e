"""Language identification using bit-sliced Bloom filters of character n-grams, one per language."""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.characters import (
    Characters,
    map_text_chunks,
    chunk_texts,
    find_subword_starts,
)
from starsift.llm.hashing import SpanHasher
from starsift.llm.sampling import sample_labelled_documents
from starsift.llm.shared import share
from starsift.operators.joins import join_lookup
from starsift.scratch import temporarily

UNDETERMINED = "und"

_NGRAM_ORDERS = (3, 5)
_NUM_HASHES = 3
_CELLS_PER_NGRAM = 8
_COUNT_CHUNK_BYTES = 1 << 20
# Floor the baseline so that languages with little training data still require some n-gram matches.
_MIN_BASELINE_SHARE = 0.15


class LanguageBloomFilters:
    """Bloom filters with shared hash functions, stored as one bit per language in each cell.

    The bitwise AND of an n-gram's cells gives the languages that contain it. ``usual_shares`` is
    each filter's expected n-gram match rate on text in its own language, and defaults to 1.
    """

    def __init__(
        self,
        ngrams: Mapping[str, np.ndarray],
        baseline_shares: Mapping[str, float] | None = None,
        cells_per_gram: int = _CELLS_PER_NGRAM,
    ):
        self.languages = sorted(ngrams)
        self.usual_shares = baseline_shares or dict.fromkeys(ngrams, 1.0)
        max_ngrams = max(map(len, ngrams.values()), default=0)
        self._cells = 1 << (cells_per_gram * max_ngrams).bit_length()
        bits = np.zeros((len(ngrams), self._cells), bool)
        for filter_bits, language in zip(bits, self.languages):
            filter_bits[np.concatenate(self._probes(ngrams[language]))] = True
        self.false_positive_rates = bits.mean(axis=1) ** _NUM_HASHES
        self._planes = np.packbits(bits, axis=0, bitorder="little")

    def masks(self, hashes: np.ndarray) -> list[np.ndarray]:
        """Return each n-gram's language membership bitmask, one byte array per eight languages."""
        probes = self._probes(hashes)
        return [
            np.bitwise_and.reduce([plane[idx] for idx in probes])
            for plane in self._planes
        ]

    def shares(
        self, hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that each language contains."""
        mask_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        )
        hits = np.zeros((n_texts, 0))
        for mask in self.masks(hashes):
            mask_counts = np.bincount(
                text_indices * 256 + mask, minlength=n_texts * 256
            ).reshape(-1, 256)
            hits = np.hstack([hits, mask_counts @ mask_bits.astype(float)])
        totals = np.maximum(np.bincount(text_indices, minlength=n_texts), 1)
        hit_rates = hits[:, : len(self.languages)] / totals[:, None]
        # Correct for Bloom filter false positives among the n-grams that a language lacks.
        return np.clip(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates),
            0,
            1,
        )

    def identify(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's language index and score; ``len(languages)`` means undetermined."""
        hashes, text_indices = hash_char_ngrams(texts)
        has_letters = np.bincount(text_indices, minlength=len(texts)) > 0
        scores = np.pad(self.shares(hashes, text_indices, len(texts)), ((0, 0), (0, 1)))
        lang_indices = np.where(has_letters, scores.argmax(axis=1), len(self.languages))
        return np.column_stack([lang_indices, scores.max(axis=1)])

    def _probes(self, hashes: np.ndarray) -> list[np.ndarray]:
        signed = hashes.view(np.int64)
        step = signed >> 32 | 1
        return [
            (signed + probe * step) & (self._cells - 1) for probe in range(_NUM_HASHES)
        ]


def hash_char_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the character 3- and 5-grams in lowercased words, and their text indices."""
    characters = Characters.lowered(texts)
    is_letter = characters.where(str.isalpha)
    hasher = SpanHasher(characters.points * is_letter)
    starts = {order: find_subword_starts(is_letter, order) for order in _NGRAM_ORDERS}
    hashes = [hasher(pos, pos + order) for order, pos in starts.items()]
    return np.concatenate(hashes), np.concatenate(
        [characters.owners(pos) for pos in starts.values()]
    )


def train_language_filters(
    documents: DataFrame,
    max_documents: int = 8000,
    min_rate: float = 1e-5,
    min_relative_rate: float = 0.2,
) -> LanguageBloomFilters:
    """Train on ``text`` and non-null ``lang`` from a balanced sample of up to ``max_documents``.

    An n-gram needs a relative frequency of at least ``min_rate`` in a language, which caps each
    filter at 1 / ``min_rate`` entries. That frequency must also be at least ``min_relative_rate``
    times its highest in any language, which keeps quotations and mislabelled documents out of the
    filters.
    """
    sample = sample_labelled_documents(documents, documents, "lang", max_documents)
    partial_counts = sample.mapInArrow(_count_ngrams, "lang string, gram long, n long")
    with temporarily(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ) as counts:
        totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        rate = F.col("n") / F.col("total")
        # Singletons estimate the unseen n-gram mass (Good-Turing); exclude them from the baseline.
        adjusted_rate = F.when(F.col("n") > 1, rate).otherwise(0.0)
        vocabulary = (
            join_lookup(counts, totals, "lang")
            .where(rate >= min_rate)
            .withColumn("highest", F.max(rate).over(Window.partitionBy("gram")))
            .where(rate >= min_relative_rate * F.col("highest"))
            .select("lang", "gram", adjusted_rate.alias("rate"))
            .toArrow()
        )
    by_lang = vocabulary.group_by("lang").aggregate(
        [("gram", "list"), ("rate", "list")]
    )
    languages, ngrams, rates = (
        by_lang[name].to_numpy() for name in ("lang", "gram_list", "rate_list")
    )
    return LanguageBloomFilters(
        dict(zip(languages, ngrams)), dict(zip(languages, map(math.fsum, rates)))
    )


def identify_languages(
    documents: DataFrame, filters: LanguageBloomFilters
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the full text's n-grams in that language.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the filters
    have no languages. Ties resolve to the first language in code point order, even when no n-gram
    matches. Preserves all rows, including duplicates, and does not shuffle. Existing columns with
    these names are replaced.
    """
    predictions = documents.withColumn("score", _predict_language(documents, filters))
    return predictions.withColumns(
        {"lang_pred": F.col("score.lang"), "score": F.col("score.share")}
    )


def filter_by_language(
    documents: DataFrame,
    filters: LanguageBloomFilters,
    languages: Sequence[str] | None = None,
    min_purity: float = 0.6,
) -> DataFrame:
    """Return, unchanged, the rows written mostly in one of ``languages`` (default: any known one).

    Purity is a text's score divided by its language's baseline score, and estimates the fraction
    of the text in that language. Texts without letters and evenly mixed texts are dropped.
    """
    prediction = _predict_language(documents, filters)
    is_allowed = prediction["lang"].isin(
        filters.languages if languages is None else list(languages)
    )
    return documents.where(is_allowed & (prediction["purity"] >= min_purity))


def _predict_language(documents: DataFrame, filters: LanguageBloomFilters) -> Column:
    shared_filters = share(documents.sparkSession, filters)
    labels = [*filters.languages, UNDETERMINED]
    baselines = np.maximum(
        [filters.usual_shares.get(label, 1.0) for label in labels], _MIN_BASELINE_SHARE
    )

    @F.arrow_udf("lang string, share double, purity double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        raw_indices, scores = map_text_chunks(texts, shared_filters.value.identify).T
        lang_indices = raw_indices.astype(int)
        columns = (
            pa.array(labels).take(lang_indices),
            scores,
            scores / baselines[lang_indices],
        )
        return pa.StructArray.from_arrays(columns, ["lang", "share", "purity"])

    return predict_udf("text")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], language))
            for chunk in chunk_texts(texts, _COUNT_CHUNK_BYTES):
                ngrams, counts = np.unique(
                    hash_char_ngrams(chunk)[0], return_counts=True
                )
                columns = [
                    pa.repeat(language, len(ngrams)),
                    ngrams.view(np.int64),
                    counts,
                ]
                yield pa.record_batch(columns, ["lang", "gram", "n"])
