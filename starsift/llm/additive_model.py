"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum over lookup tables: one per feature and one per selected feature pair. The
tables are learned by cyclic gradient boosting of very shallow trees.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_MAIN_BINS = 256
_PAIR_BINS = 32
# L2 regularization added to each leaf's Hessian, so that a few samples cannot give it a large value.
_LEAF_PENALTY = 1.0


@dataclass
class Term:
    """The per-bin log-odds contribution of one feature or feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], all_edges: list[np.ndarray]) -> "Term":
        edges = tuple(all_edges[feature] for feature in features)
        return cls(
            features,
            edges,
            np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def contributions(self, values: np.ndarray) -> np.ndarray:
        """Return each term's contribution to each row's log-odds, fully explaining its score."""
        return np.column_stack(
            [term.table.ravel()[term.cells(values)] for term in self.terms]
        )

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        return _sigmoid(self.intercept + self.contributions(values).sum(axis=1))


def fit_additive_model(
    values: np.ndarray,
    labels: np.ndarray,
    n_pairs: int = 6,
    n_rounds: int = 80,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Fit the main effects, then the ``n_pairs`` interactions that best explain the residuals."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)
    features = range(values.shape[1])

    main_edges = [_bin_edges(column, _MAIN_BINS) for column in values.T]
    main_terms = [Term.blank((feature,), main_edges) for feature in features]
    _boost(main_terms, values, labels, log_odds, n_rounds, learning_rate)

    def compute_gain(term: Term) -> float:
        return _fit_pair_tree(
            *_compute_gradient_histograms(term, term.cells(values), labels, log_odds)
        )[0]

    pair_edges = [_bin_edges(column, _PAIR_BINS) for column in values.T]
    candidates = [Term.blank(pair, pair_edges) for pair in combinations(features, 2)]
    pair_terms = sorted(candidates, key=compute_gain, reverse=True)[:n_pairs]
    _boost(pair_terms, values, labels, log_odds, n_rounds // 2, learning_rate)
    return AdditiveModel(intercept, main_terms + pair_terms)


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges: half are quantiles, half are evenly spaced to cover gaps in the data."""
    if not len(column):
        return column
    fractions = np.linspace(0, 1, n_bins // 2 + 1)[1:-1]
    return np.union1d(
        np.quantile(column, fractions), column.min() + fractions * np.ptp(column)
    )


def _boost(
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    n_rounds: int,
    learning_rate: float,
) -> None:
    """Fit one tree per term in each round, updating the term tables and ``log_odds`` in place."""
    bin_indices_by_term = [term.cells(values) for term in terms]
    for _ in range(n_rounds):
        for term, bin_indices in zip(terms, bin_indices_by_term):
            fit_tree = (
                _fit_single_feature_tree if term.table.ndim == 1 else _fit_pair_tree
            )
            step = (
                learning_rate
                * fit_tree(
                    *_compute_gradient_histograms(term, bin_indices, labels, log_odds)
                )[1]
            )
            term.table += step
            log_odds += step.ravel()[bin_indices]


def _compute_gradient_histograms(
    term: Term, bin_indices: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Return the log-likelihood's gradient (slope) and negative Hessian (curvature) per bin."""
    probabilities = _sigmoid(log_odds)
    return [
        np.bincount(bin_indices, weights, term.table.size).reshape(term.table.shape)
        for weights in (labels - probabilities, probabilities * (1 - probabilities))
    ]


def _find_best_splits(
    slope: np.ndarray, curvature: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split's gain and the first bin of its right leaf, along the last axis."""
    left_slope = slope.cumsum(axis=-1)
    left_curvature = curvature.cumsum(axis=-1)
    right_slope = left_slope[..., -1:] - left_slope
    right_curvature = left_curvature[..., -1:] - left_curvature
    gains = left_slope**2 / (left_curvature + _LEAF_PENALTY)
    gains += right_slope**2 / (right_curvature + _LEAF_PENALTY)
    best_gain = gains.max(axis=-1)
    # Splits across empty bins have equal gain. Pick the middle one to maximize the margin.
    cumulative_ties = (gains == best_gain[..., None]).cumsum(axis=-1)
    return best_gain, (2 * cumulative_ties < cumulative_ties[..., -1:]).sum(axis=-1) + 1


def _compute_leaf_values(
    slope: np.ndarray, curvature: np.ndarray, splits: list[int]
) -> np.ndarray:
    """Return the Newton step of the leaf containing each bin."""
    leaf_ids = np.searchsorted(sorted(splits), np.arange(len(slope)), side="right")
    return (
        np.bincount(leaf_ids, slope)
        / (np.bincount(leaf_ids, curvature) + _LEAF_PENALTY)
    )[leaf_ids]


def _fit_single_feature_tree(
    slope: np.ndarray, curvature: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a depth-2 tree on one feature and return its gain and lookup table."""
    _, root_split = _find_best_splits(slope, curvature)
    is_left = np.arange(len(slope)) < root_split
    child_masks = np.array([is_left, ~is_left])
    gains, splits = _find_best_splits(slope * child_masks, curvature * child_masks)
    child_splits = [
        split for split, mask in zip(splits, child_masks) if mask[split - 1]
    ]
    return gains.sum(), _compute_leaf_values(
        slope, curvature, [root_split, *child_splits]
    )


def _fit_pair_tree(
    slope: np.ndarray, curvature: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the gain and lookup table of the best tree splitting one feature, then the other."""
    row_gain, row_table = _fit_row_first_tree(slope, curvature)
    column_gain, column_table = _fit_row_first_tree(slope.T, curvature.T)
    return (
        (row_gain, row_table)
        if row_gain >= column_gain
        else (column_gain, column_table.T)
    )


def _fit_row_first_tree(
    slope: np.ndarray, curvature: np.ndarray
) -> tuple[float, np.ndarray]:
    prefix_sums = slope.cumsum(axis=0), curvature.cumsum(axis=0)
    slopes, curvatures = (np.array([sums, sums[-1] - sums]) for sums in prefix_sums)
    gains, splits = _find_best_splits(slopes, curvatures)
    row = gains.sum(axis=0).argmax()
    upper, lower = (
        _compute_leaf_values(slopes[s, row], curvatures[s, row], [splits[s, row]])
        for s in (0, 1)
    )
    return gains[:, row].sum(), np.where(
        np.arange(len(slope))[:, None] <= row, upper, lower
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
