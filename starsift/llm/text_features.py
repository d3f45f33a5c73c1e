"""Language-agnostic features that measure text structure and repetition."""

from collections.abc import Callable, Sequence

import numpy as np

from starsift.llm.characters import Characters, find_runs
from starsift.llm.hashing import SpanHasher

FEATURES = (
    "repeated_phrase_share",
    "doubled_word_share",
    "symbol_share",
    "exclamation_share",
    "letterless_word_share",
    "capital_share",
    "letter_share",
    "digit_share",
    "stop_share",
    "short_word_share",
    "repeated_word_share",
    "repeated_line_share",
    "finished_line_share",
    "log_words",
    "log_word_length",
    "log_line_length",
)

_PUNCTUATION = ".,;:。、，"
_EXCLAMATIONS = "!?¡¿！？"
_PHRASE_WORDS = 4


def text_features(texts: Sequence[str]) -> np.ndarray:
    """Compute one row of ``FEATURES`` over each full text. Ratios with a zero denominator are 0."""
    characters = Characters(texts)
    is_visible = ~characters.where(str.isspace)
    is_letter = characters.where(str.isalpha)
    hasher = SpanHasher(characters.points)
    features = {
        **_compute_character_features(characters, is_visible, is_letter),
        **_compute_word_features(characters, is_visible, is_letter, hasher),
        **_compute_line_features(characters, hasher),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _compute_character_features(
    characters: Characters, is_visible: np.ndarray, is_letter: np.ndarray
) -> dict:
    def count(predicate: Callable[[str], bool]) -> np.ndarray:
        return characters.count(characters.where(predicate))

    n_visible = characters.count(is_visible)
    n_letters = characters.count(is_letter)
    n_digits = count(str.isdigit)
    n_punct = count(_PUNCTUATION.__contains__)
    n_exclamations = count(_EXCLAMATIONS.__contains__)
    return {
        "letter_share": _ratio(n_letters, n_visible),
        "capital_share": _ratio(count(str.isupper), n_letters),
        "digit_share": _ratio(n_digits, n_visible),
        "stop_share": _ratio(n_punct, n_visible),
        "exclamation_share": _ratio(n_exclamations, n_visible),
        "symbol_share": _ratio(
            n_visible - n_letters - n_digits - n_punct - n_exclamations, n_visible
        ),
    }


def _compute_word_features(
    characters: Characters,
    is_visible: np.ndarray,
    is_letter: np.ndarray,
    hasher: SpanHasher,
) -> dict:
    starts, ends = find_runs(is_visible)
    text_ids = characters.owners(starts)
    hashes = hasher(starts, ends)
    n_texts = characters.n_texts
    cumulative_letters = np.cumsum(is_letter)
    has_no_letters = cumulative_letters[ends] == cumulative_letters[starts - 1]
    repeats_previous = np.zeros(len(starts), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    phrase_starts = np.flatnonzero(
        text_ids[_PHRASE_WORDS - 1 :] == text_ids[: 1 - _PHRASE_WORDS]
    )
    phrase_hashes = SpanHasher(hashes)(phrase_starts, phrase_starts + _PHRASE_WORDS)
    return {
        "log_words": np.log1p(np.bincount(text_ids, minlength=n_texts)),
        "log_word_length": np.log1p(_mean(ends - starts, text_ids, n_texts)),
        "short_word_share": _mean(ends - starts <= 3, text_ids, n_texts),
        "letterless_word_share": _mean(has_no_letters, text_ids, n_texts),
        "doubled_word_share": _mean(repeats_previous, text_ids, n_texts),
        "repeated_word_share": _repeated_share(hashes, text_ids, n_texts),
        "repeated_phrase_share": _repeated_share(
            phrase_hashes, text_ids[phrase_starts], n_texts
        ),
    }


def _compute_line_features(characters: Characters, hasher: SpanHasher) -> dict:
    in_line = (characters.points != ord("\n")) & (characters.points != ord("\r"))
    in_line[characters.bounds[:-1]] = in_line[characters.bounds[1:] - 1] = False
    starts, ends = find_runs(in_line)
    text_ids = characters.owners(starts)
    n_texts = characters.n_texts
    ends_in_punct = np.isin(
        characters.points[ends - 1], [*map(ord, _PUNCTUATION + _EXCLAMATIONS)]
    )
    return {
        "log_line_length": np.log1p(_mean(ends - starts, text_ids, n_texts)),
        "repeated_line_share": _repeated_share(hasher(starts, ends), text_ids, n_texts),
        "finished_line_share": _mean(ends_in_punct, text_ids, n_texts),
    }


def _repeated_share(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the fraction of items in each text that duplicate an earlier item."""
    # The text id occupies the high bits, so sorting only reorders items within each text.
    keys = np.sort(text_ids << 44 | (hashes >> np.uint64(20)).view(np.int64))
    return _mean(np.diff(keys, prepend=-1) == 0, text_ids, n_texts)


def _mean(values: np.ndarray, text_ids: np.ndarray, n_texts: int) -> np.ndarray:
    return _ratio(
        np.bincount(text_ids, values, n_texts), np.bincount(text_ids, minlength=n_texts)
    )


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
