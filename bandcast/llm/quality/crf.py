"""A linear-chain conditional random field (CRF) with binary labels.

Based on Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). A label sequence
scores ``weights @ features`` at each position labelled 1, plus ``transitions[a, b]`` for each
transition from label ``a`` to label ``b``.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from bandcast.llm.fitting import minimize


class ChainCrf(NamedTuple):
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def from_vector(cls, params: np.ndarray) -> "ChainCrf":
        return cls(params[:-4], params[-4:].reshape(2, 2))

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
    ) -> "ChainCrf":
        """Fit the model to equal-length sequences by L2-regularised maximum likelihood.

        ``features`` has shape (sequence, position, feature). Unless both labels are present, all
        parameters are 0 and the model always predicts 0.
        """
        initial_params = np.zeros(features.shape[2] + 4)
        if labels.all() or not labels.any():
            return cls.from_vector(initial_params)
        transition_counts = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        observed = np.append(features[labels == 1].sum(axis=0), transition_counts)

        def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_z, expected = cls.from_vector(params).expectations(features)
            loss = log_z - observed @ params + l2_penalty * params @ params / 2
            return (
                loss / labels.size,
                (expected - observed + l2_penalty * params) / labels.size,
            )

        return cls.from_vector(minimize(compute_loss, initial_params))

    def expectations(self, features: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the summed log partition function and its gradient using forward-backward."""
        scores = (features @ self.weights).T
        scores = np.stack([np.zeros_like(scores), scores], axis=1)
        # Shape: (position, previous label, label, sequence).
        edges = self.transitions[:, :, None] + scores[1:, None]
        forward = scores.copy()
        backward = np.zeros_like(scores)
        for position, edge in enumerate(edges):
            forward[position + 1] = np.logaddexp.reduce(
                forward[position, :, None] + edge, axis=0
            )
        for position, edge in reversed(list(enumerate(edges))):
            backward[position] = np.logaddexp.reduce(
                edge + backward[position + 1], axis=1
            )
        log_z = np.logaddexp.reduce(forward[-1], axis=0)
        positive_probs = np.exp(forward[:, 1] + backward[:, 1] - log_z)
        edge_probs = np.exp(forward[:-1, :, None] + edges + backward[1:, None] - log_z)
        gradient = np.append(
            np.tensordot(positive_probs.T, features), edge_probs.sum(axis=(0, 3))
        )
        return log_z.sum(), gradient

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find the most likely labels for each sequence ``offsets[i]:offsets[i + 1]`` with Viterbi.

        Ties resolve to label 0.
        """
        scores = (features @ self.weights).tolist()
        labels = np.zeros(len(scores), bool)
        for start, end in pairwise(offsets.tolist()):
            if end > start:
                labels[start:end] = _viterbi(
                    scores[start:end], self.transitions.tolist()
                )
        return labels


def _viterbi(scores: list[float], transitions: list[list[float]]) -> list[bool]:
    (trans_00, trans_01), (trans_10, trans_11) = transitions
    best_0, best_1, backpointers = 0.0, scores[0], []
    for score in scores[1:]:
        to_0 = (best_0 + trans_00, best_1 + trans_10)
        to_1 = (best_0 + trans_01, best_1 + trans_11)
        backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
        best_0, best_1 = max(to_0), max(to_1) + score
    path = [best_1 > best_0]
    for backpointer in reversed(backpointers):
        path.append(backpointer[path[-1]])
    return path[::-1]
