"""A fastText-style softmax classifier over averaged subword embeddings (Joulin et al., 2017)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from starsift.llm.characters import Characters, find_subword_starts
from starsift.llm.hashing import SpanHasher

_NGRAM_ORDERS = (3, 4, 5, 6)
_BUCKET_BITS = 31
_PREFILTER_SHIFT = _BUCKET_BITS - 17
# Smaller bags are padded with zero vectors, so one spurious subword cannot dominate a prediction.
_MIN_BAG_SIZE = 512


def hash_subwords(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the hash bucket and text index of every subword.

    Subwords are the character n-grams of a lowercased word with a boundary marker at each end.
    """
    characters = Characters.lowered(texts)
    in_word = characters.where(str.isalnum)
    hasher = SpanHasher(characters.points * in_word)
    for order in _NGRAM_ORDERS:
        starts = find_subword_starts(in_word, order)
        buckets = hasher(starts, starts + order) >> np.uint64(64 - _BUCKET_BITS)
        yield buckets.view(np.int64), characters.owners(starts)


class SubwordBags(NamedTuple):
    """A sparse text-by-vocabulary matrix of normalized subword frequencies, in COO format."""

    n_texts: int
    text: np.ndarray
    entry: np.ndarray
    share: np.ndarray

    def mean_vectors(self, vectors: np.ndarray) -> np.ndarray:
        """Return the mean of each text's subword ``vectors``."""
        return _weighted_sums(vectors, self.entry, self.share, self.text, self.n_texts)

    def entry_totals(self, text_values: np.ndarray, n_entries: int) -> np.ndarray:
        """Multiply by the transposed matrix to backpropagate gradients to the subword vectors."""
        return _weighted_sums(text_values, self.text, self.share, self.entry, n_entries)


class Vocabulary:
    """The subword buckets that have an embedding. All other buckets map to the zero vector."""

    def __init__(self, buckets: np.ndarray):
        self._buckets = np.sort(buckets)
        # Prefilter on the leading hash bits so that most subwords skip the binary search.
        self._may_be_listed = np.zeros(1 << (_BUCKET_BITS - _PREFILTER_SHIFT), bool)
        self._may_be_listed[self._buckets >> _PREFILTER_SHIFT] = True

    def __len__(self) -> int:
        return len(self._buckets)

    def bags(self, texts: Sequence[str]) -> SubwordBags:
        sizes, packed_indices = np.zeros(len(texts)), []
        for buckets, text_ids in hash_subwords(texts):
            sizes += np.bincount(text_ids, minlength=len(texts))
            candidates = np.flatnonzero(
                self._may_be_listed[buckets >> _PREFILTER_SHIFT]
            )
            vocab_ids = (
                np.searchsorted(self._buckets, buckets[candidates], side="right") - 1
            )
            in_vocab = self._buckets[vocab_ids] == buckets[candidates]
            packed_indices.append(
                (text_ids[candidates] << _BUCKET_BITS | vocab_ids)[in_vocab]
            )
        packed_indices, counts = np.unique(
            np.concatenate(packed_indices), return_counts=True
        )
        rows, cols = np.divmod(packed_indices, 1 << _BUCKET_BITS)
        return SubwordBags(
            len(texts), rows, cols, counts / np.maximum(sizes, _MIN_BAG_SIZE)[rows]
        )


@dataclass(frozen=True)
class SubwordModel:
    """Subword embeddings and a linear layer applied to their mean.

    A misspelled word shares many subwords with the correct spelling, so it has a similar effect.
    """

    vocabulary: Vocabulary
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return class probabilities with shape (n_texts, n_classes)."""
        hidden = self.vocabulary.bags(texts).mean_vectors(self.vectors)
        return _softmax(hidden @ self.weights + self.biases)


def fit_subword_model(
    vocabulary: Vocabulary,
    bags: SubwordBags,
    labels: np.ndarray,
    n_classes: int = 2,
    embedding_dim: int = 8,
    steps: int = 300,
    learning_rate: float = 0.5,
    penalty: float = 1e-3,
    seed: int = 0,
) -> SubwordModel:
    """Jointly fit the embeddings and softmax layer with full-batch Adam on cross-entropy loss.

    ``penalty`` regularizes each embedding's L2 norm, shrinking subwords that occur by chance in a
    few examples towards zero. With no examples, all classes are equally likely.
    """
    rng = np.random.default_rng(seed)
    vectors = np.zeros((len(vocabulary), embedding_dim))
    weights = rng.normal(size=(embedding_dim, n_classes))
    biases = np.zeros(n_classes)
    parameters = (vectors, weights, biases)
    one_hot_labels = np.eye(n_classes)[labels]
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]

    for step in range(1, steps + 1):
        # Project first: it commutes with averaging, and there are fewer classes than dimensions.
        errors = (
            _softmax(bags.mean_vectors(vectors @ weights) + biases) - one_hot_labels
        )
        subword_errors = bags.entry_totals(errors, len(vocabulary))
        norms = np.sqrt((vectors**2).sum(axis=1, keepdims=True) + 1.0)
        gradients = (
            subword_errors @ weights.T + penalty * vectors / norms,
            vectors.T @ subword_errors + penalty * weights,
            errors.sum(axis=0),
        )
        step_size = learning_rate * min(1.0, 2 * (1 - step / steps))
        bias_correction = 1 - 0.9**step
        for parameter, gradient, (exp_avg, exp_avg_sq) in zip(
            parameters, gradients, moments
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.1 * (gradient**2 - exp_avg_sq)
            parameter -= (
                step_size
                * (exp_avg / bias_correction)
                / (np.sqrt(exp_avg_sq / bias_correction) + 1e-12)
            )
    return SubwordModel(vocabulary, vectors, weights, biases)


def _weighted_sums(
    values: np.ndarray,
    source_ids: np.ndarray,
    weights: np.ndarray,
    target_ids: np.ndarray,
    n_targets: int,
) -> np.ndarray:
    columns = [
        np.bincount(target_ids, column[source_ids] * weights, n_targets)
        for column in values.T
    ]
    return np.column_stack(columns).astype(float)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
