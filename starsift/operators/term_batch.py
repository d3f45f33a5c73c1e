"""Task-local TF-IDF computations on Arrow batches of token lists."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.errors import InputError
from starsift.functions.text import MIN_TERM_LENGTH
from starsift.operators.word_batch import (
    Occurrences,
    dictionary_encode,
    row_offsets,
    count_pairs,
)

# Sentinel term counted once per document, so the corpus size is computed in the same pass.
GLOBAL_CORPUS = ""


def partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's ``occurrences`` and ``documents`` counts per ``term``.

    Includes the ``GLOBAL_CORPUS`` sentinel. All columns except ``tokens`` are grouping keys.
    """
    for batch in batches:
        group_keys = {
            name: batch[name] for name in batch.column_names if name != "tokens"
        }
        yield from _terms(batch["tokens"]).totals(
            group_keys, ["term", "occurrences", "documents"]
        )


class Vectorizer:
    """In-memory TF-IDF vectorizer for a small number of vocabularies.

    Built from rows of ``corpus``, ``term``, ``position`` and ``idf``.
    """

    def __init__(self, entries: pa.Table):
        entries = (
            entries.group_by(entries.column_names).aggregate([]).sort_by("position")
        )
        self._corpora = entries["corpus"].unique()
        self._terms = entries["term"].unique()
        self._positions = entries["position"].to_numpy()
        self._idf = entries["idf"].to_numpy()
        corpus_ids = _lookup_indices(entries["corpus"], self._corpora)
        self._keys = pa.array(
            corpus_ids * len(self._terms)
            + _lookup_indices(entries["term"], self._terms)
        )
        if len(self._keys.unique()) < len(entries):
            raise InputError("The vocabulary gives a term two different values")

    def vectors(self, corpus: pa.Array, tokens: pa.Array) -> pa.StructArray:
        """Compute each row's ``positions`` and ``weights`` using its corpus's vocabulary."""
        terms, rows, batch_term_ids = _terms(tokens)
        corpus_ids = _lookup_indices(corpus, self._corpora)[rows]
        term_ids = _lookup_indices(terms, self._terms)[batch_term_ids]
        is_known = (corpus_ids >= 0) & (term_ids >= 0)
        entry_ids = _lookup_indices(
            (corpus_ids * len(self._terms) + term_ids)[is_known], self._keys
        )
        is_match = entry_ids >= 0
        rows, entry_ids, counts = count_pairs(
            rows[is_known][is_match], entry_ids[is_match], len(self._keys)
        )

        weights = counts * self._idf[entry_ids]
        weights /= np.sqrt(np.bincount(rows, weights * weights))[rows]
        offsets = row_offsets(rows, len(tokens))
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values, mask=tokens.is_null())
            for values in (self._positions[entry_ids], weights)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["positions", "weights"])


def _terms(tokens: pa.Array) -> Occurrences:
    """Extract unigrams and bigrams like ``text.terms``, plus one ``GLOBAL_CORPUS`` per document."""
    words, rows, word_ids = Occurrences.of_lists(tokens).of_length(MIN_TERM_LENGTH)
    same_row = rows[:-1] == rows[1:]
    bigram_keys, bigram_ids = dictionary_encode(
        pa.array((word_ids[:-1] * len(words) + word_ids[1:])[same_row])
    )
    bigram_words = (
        words.take(ids) for ids in np.divmod(bigram_keys.to_numpy(), len(words))
    )
    bigrams = pc.binary_join_element_wise(*bigram_words, pa.scalar(" ", words.type))

    # Re-encode so that a token containing a space gets the same id as the matching bigram.
    sentinel = pa.array([GLOBAL_CORPUS], words.type)
    terms, id_mapping = dictionary_encode(pa.concat_arrays([words, bigrams, sentinel]))
    document_rows = np.flatnonzero(tokens.is_valid())
    term_ids = np.concatenate(
        [word_ids, bigram_ids + len(words), np.full(len(document_rows), -1)]
    )
    rows = np.concatenate([rows, rows[1:][same_row], document_rows])
    return Occurrences(terms, rows, id_mapping[term_ids])


def _lookup_indices(values, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)
