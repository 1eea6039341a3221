"""Sequential, single-process reference implementation of best-first quantile boosting.

Rows with a NaN label are routed through the trees but excluded from training.
"""

import numpy as np


def find_best_split(binned, residual, rows, min_rows):
    """Return (gain, left rows, right rows) for the split that best separates residuals <= 0."""
    best = (0.0, None, None)
    masks = (~np.isnan(residual[rows]), residual[rows] <= 0)
    for bins in binned[:, rows]:
        n_left, n_below = (np.cumsum(np.bincount(bins, weights)) for weights in masks)
        n_right = n_left[-1] - n_left
        excess = (n_below * n_left[-1] - n_below[-1] * n_left) * (
            np.fmin(n_left, n_right) >= min_rows
        )
        gains = excess**2 / np.maximum(n_left * n_right * n_left[-1], 1)
        if gains.max() > best[0]:
            best = (
                gains.max(),
                rows[bins <= gains.argmax()],
                rows[bins > gains.argmax()],
            )
    return best


def grow_leaves(binned, residual, settings):
    """Grow one tree and return the row indices in each leaf."""
    leaves, new_leaves = [], [np.arange(len(residual))]
    while True:
        leaves += [
            (find_best_split(binned, residual, rows, settings.min_leaf_rows), rows)
            for rows in new_leaves
        ]
        best_index = max(range(len(leaves)), key=lambda i: leaves[i][0][0])
        gain, *new_leaves = leaves[best_index][0]
        if gain <= 0 or len(leaves) == settings.max_leaves:
            return [rows for _, rows in leaves]
        del leaves[best_index]


def fit_predict(binned, label, quantile, settings):
    """Run all boosting rounds and return each row's prediction. Assumes quantile < 0.5."""
    predictions = np.full(len(label), np.nanquantile(label, quantile))
    for _ in range(settings.rounds):
        for rows in grow_leaves(binned, label - predictions, settings):
            predictions[rows] += settings.learning_rate * np.nanquantile(
                label[rows] - predictions[rows], quantile
            )
    return predictions
