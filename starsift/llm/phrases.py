"""Locally consistent parsing by deterministic coin tossing (Cole and Vishkin, 1986).

A text is split into short phrases, whose hashes are grouped into longer phrases until one hash
remains. Each boundary depends only on a few neighbouring hashes, never on position. A substring
therefore parses identically wherever it occurs, except for a few phrases at its ends on each level.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from starsift.llm.hashing import SpanHasher, mix64

# Four rounds reduce 64-bit hashes to six colours.
_COIN_TOSS_ROUNDS = 4


class Level(NamedTuple):
    """The text index, hash (``name``) and length of each phrase in a parse level, in text order."""

    text: np.ndarray
    name: np.ndarray
    length: np.ndarray

    def where(self, mask: np.ndarray) -> "Level":
        return Level(*(column[mask] for column in self))

    def opens_text(self) -> np.ndarray:
        return np.diff(self.text, prepend=np.int32(-1)) != 0

    def starts(self) -> np.ndarray:
        """Return each phrase's start offset within its text, in code points."""
        offsets = np.cumsum(self.length, dtype=np.int64) - self.length
        return offsets - np.maximum.accumulate(offsets * self.opens_text())


def parse(texts: Sequence[str]) -> Iterator[Level]:
    """Yield each level above the character level, dropping a text once it is a single phrase."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) for text in texts]
    )
    level = Level(text_ids, code_points, np.ones(len(code_points), np.int32))
    while len(level.text):
        level = _cut(_merge_runs(level))
        yield level
        is_text_start = level.opens_text()
        is_root = is_text_start & np.append(is_text_start[1:], True)
        if is_root.any():
            level = level.where(~is_root)


def _merge_runs(level: Level) -> Level:
    """Collapse each run of equal hashes into one, as coin tossing requires distinct neighbours."""
    is_run_start = level.opens_text()
    is_run_start[1:] |= level.name[1:] != level.name[:-1]
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(run_starts, append=len(is_run_start)).astype(np.int32)
    hashes = level.name[run_starts].astype(np.uint64)
    run_indices = np.flatnonzero(run_lengths > 1)
    hashes[run_indices] = mix64(
        mix64(hashes[run_indices]) + run_lengths[run_indices].astype(np.uint64)
    )
    return Level(level.text[run_starts], hashes, level.length[run_starts] * run_lengths)


def _cut(level: Level) -> Level:
    """Start a phrase at each local maximum of the colouring. Maxima are 2 to 10 elements apart."""
    is_start = level.opens_text()
    colours = level.name
    text_starts = np.flatnonzero(is_start)
    for _ in range(_COIN_TOSS_ROUNDS):
        colours = _deterministic_coin_toss(colours, text_starts)
    # Never start a phrase at a text's second or last element, so each level at least halves in size.
    is_interior = ~(is_start[:-2] | is_start[2:])
    is_start[1:-1] |= (
        is_interior & (colours[1:-1] > colours[:-2]) & (colours[1:-1] > colours[2:])
    )
    starts = np.flatnonzero(is_start)
    hashes = SpanHasher(level.name)(starts, np.append(starts[1:], len(is_start)))
    return Level(
        level.text[starts],
        hashes,
        np.add.reduceat(level.length, starts, dtype=np.int32),
    )


def _deterministic_coin_toss(
    colours: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Recolour by the index and value of the lowest bit that differs from the left neighbour."""
    diff_bits = colours ^ np.roll(colours, 1)
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + ((colours & lowest_bit) != 0)
