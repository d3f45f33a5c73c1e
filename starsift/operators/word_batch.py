"""Task-local word lookups and counts on Arrow batches of texts.

Words are dictionary-encoded per batch, so each distinct word is looked up only once and all
other work is done on integer arrays.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.functions.text import MIN_LATIN_LENGTH


class Occurrences(NamedTuple):
    """A batch's distinct ``words``, with the row index and word id of each occurrence."""

    words: pa.Array
    rows: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of_lists(cls, word_lists: pa.Array) -> "Occurrences":
        words, word_ids = dictionary_encode(word_lists.flatten())
        return cls(words, word_lists.value_parent_indices().to_numpy(), word_ids)

    @classmethod
    def of_spaced_words(cls, texts: pa.Array) -> "Occurrences":
        """Tokenize the output of ``text.normalize_word_separators``, matching ``text.words``."""
        raw_words, rows, word_ids = cls.of_lists(pc.ascii_split_whitespace(texts))
        words, id_mapping = dictionary_encode(
            pc.replace_substring_regex(raw_words, r"[^\w[:^ascii:]]", "")
        )
        return cls(words, rows, id_mapping[word_ids]).of_length(1)

    def where(self, word_mask: pa.Array) -> "Occurrences":
        """Filter to occurrences of the ``words`` for which ``word_mask`` is true."""
        mask = word_mask.fill_null(False).to_numpy(zero_copy_only=False)[self.numbers]
        return self._replace(rows=self.rows[mask], numbers=self.numbers[mask])

    def of_length(self, min_length: int) -> "Occurrences":
        return self.where(pc.greater_equal(pc.utf8_length(self.words), min_length))

    def totals(
        self, group_keys: dict[str, pa.Array], output_cols: list[str]
    ) -> list[pa.RecordBatch]:
        """Count each word's occurrences and the rows that contain it, per group.

        ``output_cols`` names the word, occurrence count and row count columns, in that order.
        """
        word_col, occurrences_col, row_count_col = output_cols
        rows, word_ids, counts = count_pairs(self.rows, self.numbers, len(self.words))
        keys = {name: values.take(rows) for name, values in group_keys.items()} | {
            word_col: word_ids
        }
        aggregated = (
            pa.table(keys | {"_n": counts})
            .group_by(list(keys), use_threads=False)
            .aggregate([("_n", "sum"), ("_n", "count")])
        )
        word_counts = {
            word_col: self.words.take(aggregated[word_col]),
            occurrences_col: aggregated["_n_sum"],
            row_count_col: aggregated["_n_count"],
        }
        return pa.table(
            {name: aggregated[name] for name in group_keys} | word_counts
        ).to_batches()

    def mean_values(self, lookup_table: pa.Table, num_rows: int) -> np.ndarray:
        """Return the mean ``lookup_table`` value of each row's matched words; 0 if none match."""
        values = lookup_values(lookup_table, self.words).cast(pa.float64())
        _, rows, word_ids = self.where(values.is_valid())
        sums = np.bincount(
            rows, values.to_numpy(zero_copy_only=False)[word_ids], num_rows
        )
        return sums / np.maximum(np.bincount(rows, minlength=num_rows), 1)


def lemmatize_latin_words(
    texts: pa.Array, stop_words: pa.Table, lemmas: pa.Table | None
) -> pa.Array:
    """Tokenize lowercased ``texts`` like ``text.latin_words``, remove stop words and lemmatize.

    Words with no entry in ``lemmas`` are left unchanged.
    """
    validity, offsets, data = texts.buffers()
    data = np.frombuffer(data or b"", np.uint8)
    letters = np.where(
        (data >= ord("a")) & (data <= ord("z")), data, np.uint8(ord(" "))
    )
    buffers = [validity, offsets, pa.py_buffer(letters)]
    cleaned = pa.Array.from_buffers(
        texts.type, len(texts), buffers, offset=texts.offset
    )
    tokens = Occurrences.of_lists(pc.ascii_split_whitespace(cleaned)).of_length(
        MIN_LATIN_LENGTH
    )
    words, rows, word_ids = tokens.where(
        lookup_values(stop_words, tokens.words).is_null()
    )
    if lemmas is not None:
        words = pc.coalesce(lookup_values(lemmas, words).cast(words.type), words)
    return pa.ListArray.from_arrays(row_offsets(rows, len(texts)), words.take(word_ids))


def lookup_values(lookup_table: pa.Table, words: pa.Array) -> pa.Array:
    """Return each word's value from a (word, value) table, or null if it is missing."""
    return (
        lookup_table[1]
        .combine_chunks()
        .take(pc.index_in(words, lookup_table[0].combine_chunks()))
    )


def dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct values and each input value's index in it."""
    encoded = values.dictionary_encode("encode")
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def count_pairs(
    rows: np.ndarray, ids: np.ndarray, num_ids: int
) -> tuple[np.ndarray, ...]:
    """Return sorted distinct (row, id) pairs and their counts. Ids must be below ``num_ids``."""
    pair_keys, counts = np.unique(rows * num_ids + ids, return_counts=True)
    return *np.divmod(pair_keys, num_ids), counts


def row_offsets(rows: np.ndarray, num_rows: int) -> pa.Array:
    """Build Arrow offsets for ``num_rows`` lists from their elements' ascending row indices."""
    return pa.array(np.searchsorted(rows, np.arange(num_rows + 1)), pa.int32())
