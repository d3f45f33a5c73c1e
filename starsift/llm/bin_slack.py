"""Minimum bin slack (Gupta and Ho, 1999): pack windows one at a time, minimizing unused space."""

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence


def find_min_slack_multiset(
    length_counts: Mapping[int, int], lengths: Sequence[int], capacity: int
) -> Counter:
    """Return the item counts per length that come closest to ``capacity`` without exceeding it.

    ``length_counts`` holds the available items per length and ``lengths`` lists its keys in
    ascending order. ``reachable`` is a subset-sum bitset: bit s is set if the lengths tried so far
    can sum to s. Long items are tried first and the search stops at the first exact fit, which
    saves the short ones for later windows.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for index in reversed(range(bisect_right(lengths, capacity))):
        length = lengths[index]
        history.append((length, reachable))
        # Binary decomposition: chunks of 1, 2, 4, ... items can represent every count.
        remaining = min(length_counts[length], capacity // length)
        chunk_size = 1
        while remaining:
            chunk_size = min(chunk_size, remaining)
            reachable |= (reachable << length * chunk_size) & capacity_mask
            remaining = remaining - chunk_size
            chunk_size = 2 * chunk_size
        if reachable >> capacity:
            break

    selected_counts = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected_counts[length] += 1
            total -= length
    return selected_counts


def generate_packing_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (multiset of lengths, window count) pairs that cover ``length_counts`` exactly.

    Each window starts with the longest remaining item, so hard-to-fit items are not left until last.
    """
    length_counts, lengths = Counter(length_counts), sorted(length_counts)
    while lengths:
        longest = lengths[-1]
        length_counts[longest] -= 1
        pattern = find_min_slack_multiset(length_counts, lengths, capacity - longest)
        length_counts[longest] += 1
        pattern[longest] += 1

        n_windows = min(
            length_counts[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            length_counts[length] -= count * n_windows
            if not length_counts[length]:
                del lengths[bisect_left(lengths, length)]
        yield pattern, n_windows
