"""Shallow regression trees on binned features, used as base learners by the quality and PII models."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Bins:
    """Bin edges for each feature."""

    edges: list[np.ndarray]

    @classmethod
    def fit(cls, features: np.ndarray, max_bins: int) -> "Bins":
        """Place edges midway between adjacent distinct values, only at quantiles if there are over ``max_bins``."""
        edges = []
        for column in features.T:
            values = np.unique(column)
            thresholds = (values[:-1] + values[1:]) / 2
            if len(values) > max_bins:
                quantiles = np.quantile(
                    column, np.arange(1, max_bins) / max_bins, method="lower"
                )
                thresholds = np.unique(
                    thresholds.take(np.searchsorted(values, quantiles), mode="clip")
                )
            edges.append(thresholds)
        return cls(edges)

    def of(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.searchsorted(thresholds, column)
                for thresholds, column in zip(self.edges, features.T)
            ]
        )


@dataclass(frozen=True)
class Tree:
    """A complete binary tree. Each level stores its nodes' split features and thresholds (the last bin to go left)."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    values: np.ndarray

    @classmethod
    def fit(
        cls,
        bins: np.ndarray,
        residual: np.ndarray,
        hessian: np.ndarray,
        depth: int,
        l2: float,
    ) -> "Tree":
        """Fit a tree as one Newton step on the loss. ``l2`` regularization shrinks leaves with little support."""
        n_features = bins.shape[1]
        n_bins = bins.max(initial=0) + 1
        node_ids = np.zeros(len(bins), np.int64)
        levels = []
        bin_offsets = np.arange(n_features) * n_bins + bins
        weights = [np.repeat(values, n_features) for values in (residual, hessian)]
        for level in range(depth):
            shape = (2**level, n_features, n_bins)
            hist_indices = (
                node_ids[:, None] * n_features * n_bins + bin_offsets
            ).ravel()
            resid_sum, hess_sum = (
                np.bincount(hist_indices, w, np.prod(shape))
                .reshape(shape)
                .cumsum(axis=2)
                for w in weights
            )
            gain = resid_sum**2 / (hess_sum + l2) + (
                resid_sum[..., -1:] - resid_sum
            ) ** 2 / (hess_sum[..., -1:] - hess_sum + l2)
            levels.append(np.divmod(gain.reshape(2**level, -1).argmax(axis=1), n_bins))
            node_ids = _route_to_child_nodes(bins, node_ids, *levels[-1])
        return cls(
            levels,
            np.bincount(node_ids, residual, 2**depth)
            / (np.bincount(node_ids, hessian, 2**depth) + l2),
        )

    def predict(self, bins: np.ndarray) -> np.ndarray:
        node_ids = np.zeros(len(bins), np.int64)
        for split_features, thresholds in self.levels:
            node_ids = _route_to_child_nodes(bins, node_ids, split_features, thresholds)
        return self.values[node_ids]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the Laplace-smoothed log-odds, which are finite for single-class labels and 0 for empty input."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def logistic_derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residual (negative gradient) and Hessian of the logistic loss for each row."""
    probability = sigmoid(log_odds)
    return labels - probability, probability * (1 - probability)


def _route_to_child_nodes(
    bins: np.ndarray,
    node_ids: np.ndarray,
    split_features: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    return 2 * node_ids + (
        bins[np.arange(len(bins)), split_features[node_ids]] > thresholds[node_ids]
    )
