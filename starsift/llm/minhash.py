"""Word n-gram shingling, MinHash LSH banding, and exact Jaccard similarity within a task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from starsift.llm.characters import Characters, find_runs
from starsift.llm.hashing import SpanHasher, mix64

_MATRIX_CELLS = 1 << 22


class Shingles(NamedTuple):
    """Concatenated n-gram hashes for a batch of texts, with the n-gram count of each text."""

    hashes: np.ndarray
    counts: np.ndarray


def compute_shingles(texts: Sequence[str], n: int) -> Shingles:
    """Hash n-grams of lowercased, whitespace-delimited words. A shorter text is one n-gram."""
    characters = Characters.lowered(texts)
    starts, ends = find_runs(~characters.where(str.isspace))
    word_hashes = SpanHasher(characters.points)(starts, ends)
    bounds = np.searchsorted(starts, characters.bounds)
    text_ids = characters.owners(starts)
    positions = np.arange(len(word_hashes))
    text_ends = bounds[text_ids + 1]
    ngram_starts = np.flatnonzero(
        (positions + n <= text_ends) | (positions == bounds[text_ids])
    )
    hashes = SpanHasher(word_hashes)(
        ngram_starts, np.minimum(ngram_starts + n, text_ends[ngram_starts])
    )
    return Shingles(hashes, np.bincount(text_ids[ngram_starts], minlength=len(texts)))


@dataclass(frozen=True)
class Banding:
    """LSH over ``bands`` * ``rows`` MinHash values. Texts matching in any band are candidates."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 160
    ) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at similarity ``threshold``.

        If none fits within ``max_hashes``, exceed the limit and use as many one-row bands as needed.
        """
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            band_match_prob = min(max(threshold**rows, 1e-12), 1 - 1e-12)
            bands = math.ceil(math.log1p(-recall) / math.log1p(-band_match_prob))
            if bands * rows <= max_hashes:
                break
        return cls(bands, rows)

    def chance_to_meet(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, shingles: Shingles) -> np.ndarray:
        """Return one row of band hashes for each text with at least one n-gram."""
        text_starts = (np.cumsum(shingles.counts) - shingles.counts)[
            shingles.counts > 0
        ]
        hashes = shingles.hashes.astype(np.uint32)
        seeds = mix64(np.arange(self.bands * self.rows))
        signatures = np.empty((len(seeds), len(text_starts)), np.uint32)
        # The inputs are already hashed, so an odd multiplier is a sufficient permutation.
        for min_hashes, multiplier in zip(signatures, seeds.astype(np.uint32) | 1):
            np.minimum.reduceat(hashes * multiplier, text_starts, out=min_hashes)
        salted = mix64(signatures + seeds[:, None]).reshape(
            self.bands, self.rows, len(text_starts)
        )
        return salted.sum(axis=1).view(np.int64).T


def compute_jaccard_similarities(
    shingles: Shingles, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact Jaccard similarity matrix for the text indices ``left`` and ``right``.

    Intersection sizes are computed by multiplying binary incidence matrices of the shared n-grams.
    """
    n_texts = len(shingles.counts)
    _, text_ids, is_first_posting = build_inverted_index(shingles)
    set_sizes = np.bincount(text_ids, minlength=n_texts)

    is_shared = ~(is_first_posting & np.append(is_first_posting[1:], True))
    text_ids = text_ids[is_shared]
    columns = np.cumsum(is_first_posting[is_shared]) - 1
    n_columns = columns.max(initial=-1) + 1
    block_width = max(_MATRIX_CELLS // n_texts, 1)
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, n_columns, block_width):
        block = slice(*np.searchsorted(columns, [start, start + block_width]))
        matrix = np.zeros((n_texts, min(block_width, n_columns - start)), np.float32)
        matrix[text_ids[block], columns[block] - start] = 1
        intersections += matrix[left] @ matrix[right].T
    intersections = np.where(left[:, None] == right, set_sizes[right], intersections)
    return intersections / (set_sizes[left, None] + set_sizes[right] - intersections)


def find_majority_ngrams(shingles: Shingles) -> np.ndarray:
    """Return the hashes of n-grams that occur in more than half of the texts."""
    hashes, _, is_first_posting = build_inverted_index(shingles)
    starts = np.flatnonzero(is_first_posting)
    return hashes[
        starts[2 * np.diff(starts, append=len(hashes)) > len(shingles.counts)]
    ]


def build_inverted_index(
    shingles: Shingles,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted, distinct (hash, text index) postings and a mask of the first one per hash."""
    order = np.argsort(shingles.hashes, kind="stable")
    hashes = shingles.hashes[order]
    text_ids = np.repeat(np.arange(len(shingles.counts)), shingles.counts)[order]
    is_first_posting = np.append(True, hashes[1:] != hashes[:-1])
    is_distinct = is_first_posting | (np.diff(text_ids, prepend=-1) != 0)
    return hashes[is_distinct], text_ids[is_distinct], is_first_posting[is_distinct]
