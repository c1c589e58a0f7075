"""Logistic regression for one stage of a classifier chain, fitted on a bounded sample."""

from typing import NamedTuple

import numpy as np

FEATURE_BITS = 22
# Feature selection thresholds: the minimum G-test statistic, and the lift of the positive class over the negative.
MIN_EVIDENCE, MIN_LIFT = 9.0, 2
L1_PENALTY, L2_PENALTY = 0.2, 0.01
ITERATIONS = 200
MIN_LOGIT = -30.0


class SparseRows(NamedTuple):
    """Sparse matrix of ``n_rows`` texts by hashed features, in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def only(self, selected: np.ndarray) -> "SparseRows":
        """Keep the selected features, reindex them by position in ``selected``, and apply ``log1p`` to the values."""
        index_map = np.full(2**FEATURE_BITS, -1, np.int32)
        index_map[selected] = np.arange(len(selected))
        reindexed = index_map[self.features]
        entries = np.flatnonzero(reindexed >= 0)
        log_values = np.log1p(self.values[entries], dtype=np.float32)
        return SparseRows(
            self.n_rows,
            self.rows[entries].astype(int),
            reindexed[entries].astype(int),
            log_values,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.features], self.n_rows)

    def transposed_times(self, weights: np.ndarray, n_features: int) -> np.ndarray:
        return np.bincount(self.features, self.values * weights[self.rows], n_features)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class LinearModel(NamedTuple):
    """Linear model over selected hashed features and the probabilities of earlier categories in the chain."""

    features: np.ndarray
    weights: np.ndarray
    chain_weights: np.ndarray
    bias: float

    @classmethod
    def of(cls, features, weights, chain_weights, bias) -> "LinearModel":
        return cls(
            np.array(features, int),
            np.array(weights, float),
            np.array(chain_weights, float),
            float(bias),
        )

    def logits(self, rows: SparseRows, earlier: np.ndarray) -> np.ndarray:
        return (
            rows.only(self.features).times(self.weights)
            + earlier @ self.chain_weights
            + self.bias
        )

    def predict(self, rows: SparseRows, earlier: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(rows, earlier))


def _select_features(
    rows: SparseRows, positive: np.ndarray, negative: np.ndarray
) -> np.ndarray:
    """Return the features that are overrepresented in the positive rows, according to their lift and a G-test."""

    def log_likelihood(pos: np.ndarray, neg: np.ndarray) -> np.ndarray:
        return sum(
            n * np.log(np.maximum(n, 1) / np.maximum(pos + neg, 1)) for n in (pos, neg)
        )

    pos, neg = (
        np.bincount(rows.features[mask[rows.rows]], minlength=2**FEATURE_BITS)
        for mask in (positive, negative)
    )
    n_pos, n_neg = positive.sum(), negative.sum()
    candidates = np.flatnonzero(pos * n_neg > MIN_LIFT * neg * n_pos)
    pos, neg = pos[candidates], neg[candidates]
    g_stat = 2 * (
        log_likelihood(pos, neg)
        + log_likelihood(n_pos - pos, n_neg - neg)
        - log_likelihood(n_pos, n_neg)
    )
    return candidates[g_stat >= MIN_EVIDENCE]


def fit_logistic(
    rows: SparseRows, earlier: np.ndarray, truth: np.ndarray, weight: np.ndarray
) -> LinearModel:
    """Fit an elastic-net logistic regression by accelerated proximal gradient descent, ignoring rows of weight 0.

    Text feature weights are constrained to be non-negative, so benign text can't offset an offending passage.
    """
    positive = (weight > 0) & (truth >= 0.5)
    negative = (weight > 0) & (truth < 0.5)
    if not (positive.any() and negative.any()):
        return LinearModel.of(
            [],
            [],
            np.zeros(earlier.shape[1]),
            -MIN_LOGIT if positive.any() else MIN_LOGIT,
        )
    features = _select_features(rows, positive, negative)
    sparse = rows.only(features)
    dense = np.column_stack([earlier, np.ones(rows.n_rows)])
    n = len(features)
    weight = weight / weight[weight > 0].mean()

    def transpose_dot(row_values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [sparse.transposed_times(row_values, n), row_values @ dense]
        )

    def loss(logits: np.ndarray) -> float:
        return weight @ (np.logaddexp(0, logits) - truth * logits)

    # Scale the step size per feature, since rare words need much larger steps than common words.
    scale, lipschitz = transpose_dot(weight) + 1, 0.1
    coef = lookahead = np.zeros(n + dense.shape[1])
    coef_logits = lookahead_logits = np.zeros(rows.n_rows)
    for step in range(ITERATIONS):
        gradient = transpose_dot(weight * (sigmoid(lookahead_logits) - truth))
        base_loss = loss(lookahead_logits)
        while True:
            curvature = lipschitz * scale
            new_coef = lookahead - gradient / curvature
            new_coef[:n] = np.maximum(new_coef[:n] - L1_PENALTY / curvature[:n], 0)
            new_coef[:-1] /= 1 + L2_PENALTY / curvature[:-1]
            logits, delta = (
                sparse.times(new_coef[:n]) + dense @ new_coef[n:],
                new_coef - lookahead,
            )
            if (
                loss(logits)
                <= base_loss + gradient @ delta + curvature @ delta**2 / 2 + 1e-9
            ):
                break
            lipschitz *= 2
        momentum = step / (step + 3)
        lookahead = new_coef + momentum * (new_coef - coef)
        lookahead_logits = logits + momentum * (logits - coef_logits)
        coef = new_coef
        coef_logits = logits
        lipschitz = lipschitz * 0.95
    nonzero = coef[:n] > 0
    return LinearModel.of(features[nonzero], coef[:n][nonzero], coef[n:-1], coef[-1])
