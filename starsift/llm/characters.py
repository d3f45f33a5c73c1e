"""Convert Arrow text batches to code point arrays, in chunks that fit the CPU cache."""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 1 << 17
_MAX_CHUNK_TEXTS = 1024


def chunk_texts(
    texts: pa.Array | pa.ChunkedArray, size: int = _CHUNK_BYTES
) -> Iterator[list[str]]:
    """Yield consecutive texts in chunks of about ``size`` bytes, without splitting any text.

    Working memory scales with the longest text rather than the batch size. Nulls become empty
    strings. Spark allows invalid UTF-8, so such bytes decode to U+FFFD instead of failing the job.
    """
    weights = pc.binary_length(texts).fill_null(0).to_numpy() + size // _MAX_CHUNK_TEXTS
    chunk_ids = (np.cumsum(weights, dtype=np.int64) - weights) // size
    for start, end in pairwise(
        np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
    ):
        encoded = texts[start:end].cast(pa.binary()).to_pylist()
        yield [(text or b"").decode(errors="replace") for text in encoded]


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Iterate over the individual texts decoded by ``chunk_texts``."""
    return chain.from_iterable(chunk_texts(texts))


def map_text_chunks(
    texts: pa.Array, func: Callable[[list[str]], np.ndarray]
) -> np.ndarray:
    """Apply ``func`` to each chunk of ``texts`` and concatenate the results in order."""
    return np.concatenate([func(chunk) for chunk in chunk_texts(texts)] or [func([])])


class Characters:
    """Texts concatenated into one code point array, each padded with a space on both sides.

    Text ``i`` occupies ``points[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, texts: Sequence[str]):
        joined = "".join(f" {text} " for text in texts)
        self.points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self.bounds = np.cumsum([0, *(len(text) + 2 for text in texts)])
        self.n_texts = len(texts)
        self._occurs = np.bincount(self.points) > 0

    @classmethod
    def lowered(cls, texts: Sequence[str]) -> "Characters":
        return cls([text.lower() for text in texts])

    def where(self, predicate: Callable[[str], bool]) -> np.ndarray:
        """Return a boolean mask from ``predicate``, evaluated once per distinct character."""
        lookup = self._occurs.copy()
        distinct_points = np.flatnonzero(self._occurs)
        lookup[distinct_points] = [
            predicate(chr(point)) for point in distinct_points.tolist()
        ]
        return lookup.take(self.points)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each position. ``positions`` must be in ascending order."""
        return np.repeat(
            np.arange(self.n_texts), np.diff(np.searchsorted(positions, self.bounds))
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.bounds[:-1], dtype=np.int64)


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each maximal run of true values, such as a word."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def find_subword_starts(in_word: np.ndarray, order: int) -> np.ndarray:
    """Return start offsets of n-grams (``order`` >= 3) within a word and its two delimiters."""
    is_valid = np.ones(max(len(in_word) - order + 1, 0), bool)
    for offset in range(1, order - 1):
        is_valid &= in_word[offset : offset + len(is_valid)]
    return np.flatnonzero(is_valid)
