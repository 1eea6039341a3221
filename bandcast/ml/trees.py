"""Binary decision trees as flat arrays, and their evaluation on a batch of rows.

Trees are evaluated with bitmasks instead of traversal (Lucchese et al., "QuickScorer", SIGIR
2015): each feature value eliminates some leaves, and the one that remains is the exit leaf. This
takes one table lookup per feature, regardless of tree depth, and vectorises across rows and trees.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

LEAF = -1

_WORD_BITS = 64
# Rows are processed in batches whose masks fit in the CPU cache.
_WORDS_PER_STEP = 1 << 15


@dataclass
class Trees:
    """Trees stored in shared node arrays. Values at or below a node's threshold go left."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    children: np.ndarray
    value: np.ndarray

    @classmethod
    def seedlings(cls, n_trees: int) -> "Trees":
        """Create ``n_trees`` trees, each consisting of a single leaf with value 0."""
        return cls(
            roots=np.arange(n_trees),
            feature=np.full(n_trees, LEAF, np.int16),
            threshold=np.zeros(n_trees),
            missing_left=np.zeros(n_trees, bool),
            children=np.zeros((n_trees, 2), np.int32),
            value=np.zeros(n_trees),
        )

    @classmethod
    def concatenate(cls, parts: Sequence["Trees"]) -> "Trees":
        """Concatenate the trees of all parts, preserving node order."""
        node_counts = [len(part.feature) for part in parts]
        offsets = np.cumsum(node_counts) - node_counts
        combined = cls(
            *map(np.concatenate, zip(*(vars(part).values() for part in parts)))
        )
        combined.roots += np.repeat(offsets, [len(part.roots) for part in parts])
        combined.children += np.repeat(offsets, node_counts)[:, None]
        return combined

    def split(
        self,
        leaves: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        missing_left: np.ndarray | bool = False,
    ) -> None:
        """Turn the given leaves into internal nodes with two new leaves each."""
        new_leaves = self.add_leaves(2 * len(leaves))
        self.children[leaves] = new_leaves.reshape(-1, 2)
        self.feature[leaves], self.threshold[leaves] = feature, threshold
        self.missing_left[leaves] = missing_left

    def add_leaves(self, n_leaves: int) -> np.ndarray:
        """Append unattached leaves with value 0 and return their node indices."""
        new_leaves = Trees.seedlings(n_leaves)
        indices = new_leaves.roots + len(self.feature)
        for name in ("feature", "threshold", "missing_left", "children", "value"):
            setattr(
                self,
                name,
                np.concatenate([getattr(self, name), getattr(new_leaves, name)]),
            )
        return indices

    def inner_levels(self, roots: np.ndarray) -> list[np.ndarray]:
        """Return the internal nodes by level, starting at ``roots``; the last level is empty."""
        levels = [roots[self.feature[roots] != LEAF]]
        while len(levels[-1]):
            children = self.children[levels[-1]].ravel()
            levels.append(children[self.feature[children] != LEAF])
        return levels

    def take(self, tree_indices: slice | np.ndarray) -> tuple["Trees", np.ndarray]:
        """Return a compact copy of the selected trees and the original index of each node."""
        roots = self.roots[tree_indices]
        internal_nodes = np.concatenate(self.inner_levels(roots))
        nodes = np.concatenate([roots, self.children[internal_nodes].ravel()])
        new_indices = np.zeros(len(self.feature), np.int32)
        new_indices[nodes] = np.arange(len(nodes))
        subset = Trees(
            roots=np.arange(len(roots)),
            feature=self.feature[nodes],
            threshold=self.threshold[nodes],
            missing_left=self.missing_left[nodes],
            children=new_indices[self.children[nodes]],
            value=self.value[nodes],
        )
        return subset, nodes

    def layout(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's tree index, first-leaf offset in that tree, and subtree leaf count."""
        levels = self.inner_levels(self.roots)
        leaf_count = np.ones(len(self.feature), np.int64)
        for parents in reversed(levels):
            leaf_count[parents] = leaf_count[self.children[parents]].sum(axis=1)
        tree_index = np.zeros_like(leaf_count)
        leaf_offset = np.zeros_like(leaf_count)
        tree_index[self.roots] = np.arange(len(self.roots))
        for parents in levels:
            left, right = self.children[parents].T
            tree_index[left] = tree_index[right] = tree_index[parents]
            leaf_offset[left], leaf_offset[right] = (
                leaf_offset[parents],
                leaf_offset[parents] + leaf_count[left],
            )
        return tree_index, leaf_offset, leaf_count

    def leaves(self) -> list[np.ndarray]:
        """Return each tree's leaves from left to right."""
        tree_index, leaf_offset, leaf_count = self.layout()
        nodes = np.flatnonzero(self.feature == LEAF)
        sorted_leaves = nodes[np.lexsort((leaf_offset[nodes], tree_index[nodes]))]
        return np.split(sorted_leaves, np.cumsum(leaf_count[self.roots]))[:-1]


class Bins:
    """The intervals between each feature's cut points.

    A feature with n cuts has n + 1 intervals, followed by one bin for missing values. In the global
    index over all features, a feature's bins range from ``first`` to ``missing``.
    """

    def __init__(self, cuts: Sequence[np.ndarray]):
        self.cuts = list(cuts)
        n_bins = np.array([len(edges) + 2 for edges in cuts], np.int64)
        self.missing = np.cumsum(n_bins) - 1
        self.first = self.missing - n_bins + 1
        self.feature = np.repeat(np.arange(len(cuts)), n_bins)
        # Per bin, the threshold that sends it and all lower bins of its feature to the left child.
        self.upper_edges = np.full(len(self.feature), np.finfo(float).max)
        for offset, edges in zip(self.first, cuts):
            self.upper_edges[offset : offset + len(edges)] = edges

    @classmethod
    def at_thresholds(cls, trees: Trees, n_features: int) -> "Bins":
        """Build the smallest set of bins that distinguishes all paths through the trees."""
        return cls(
            [np.unique(trees.threshold[trees.feature == f]) for f in range(n_features)]
        )

    @classmethod
    def refining(cls, parts: Sequence["Bins"], n_features: int) -> "Bins":
        """Build bins from the union of the cut points of all parts."""
        cuts = (
            np.hstack([[], *(part.cuts[f] for part in parts)])
            for f in range(n_features)
        )
        return cls(list(map(np.unique, cuts)))

    def __len__(self) -> int:
        return len(self.feature)

    def holding(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the global bin index of each (feature, value) pair."""
        bin_indices = self.first[features]
        for feature in np.unique(features):
            mask = features == feature
            bin_indices[mask] += np.searchsorted(self.cuts[feature], values[mask])
        return bin_indices

    def locate(self, inputs: np.ndarray) -> np.ndarray:
        """Map a (rows, features) matrix to (features, rows) bin indices, treating NaN as missing."""
        bin_indices = np.empty(inputs.T.shape, np.int64)
        for feature, (edges, values) in enumerate(zip(self.cuts, inputs.T)):
            # NaN sorts after infinity, so it falls in the last bin.
            bin_indices[feature] = np.searchsorted(np.append(edges, np.inf), values)
        return bin_indices

    def containing(self, finer_bins: "Bins") -> np.ndarray:
        """Map each global bin of ``finer_bins`` to the bin that ``locate`` assigns to its values."""
        bin_indices = np.empty(len(finer_bins), np.int32)
        for edges, finer_edges, offset in zip(
            self.cuts, finer_bins.cuts, finer_bins.first
        ):
            upper_edges = np.append(finer_edges, [np.inf, np.nan])
            bin_indices[offset : offset + len(upper_edges)] = np.searchsorted(
                np.append(edges, np.inf), upper_edges
            )
        return bin_indices


class LeafMasks:
    """Bitmasks of the leaves reachable from each bin, packed as 64 leaves per word.

    Every tree threshold must be a cut point of the bins, or greater than all cut points.
    """

    def __init__(self, trees: Trees, bins: Bins):
        tree_index, leaf_offset, leaf_count = trees.layout()
        self.n_leaves = leaf_count[trees.roots]
        n_words = -(-self.n_leaves // _WORD_BITS)
        leaf_offset = (
            leaf_offset + (np.cumsum(n_words) - n_words)[tree_index] * _WORD_BITS
        )

        # The extra column is a sentinel for words of a multi-word tree with no reachable leaf.
        leaves = np.flatnonzero(trees.feature == LEAF)
        self.nodes = np.full((n_words.sum(), _WORD_BITS + 1), -1)
        self.nodes[np.divmod(leaf_offset[leaves], _WORD_BITS)] = leaves
        self.values = np.append(trees.value, 0.0)[self.nodes]

        # A left child is unreachable from bins above the threshold, and a right child from the
        # threshold's bin and those below it.
        nodes = np.flatnonzero(trees.feature != LEAF)
        feature = trees.feature[nodes]
        last_left_bin = bins.holding(feature, trees.threshold[nodes])
        left, right = excluded = np.zeros((2, len(bins), len(self.values)), np.uint64)
        excluded_if_missing = np.zeros((len(bins.cuts), len(self.values)), np.uint64)
        for side, child in enumerate(trees.children[nodes].T):
            split_index, word, bits = _word_masks(leaf_offset[child], leaf_count[child])
            np.bitwise_or.at(
                excluded[side], (last_left_bin[split_index] + 1 - side, word), bits
            )
            non_default = trees.missing_left[nodes[split_index]] == side
            np.bitwise_or.at(
                excluded_if_missing,
                (feature[split_index[non_default]], word[non_default]),
                bits[non_default],
            )

        self._masks = {}
        accumulate = np.bitwise_or.accumulate
        for split_feature in np.unique(feature).tolist():
            feature_bins = slice(
                bins.first[split_feature], bins.missing[split_feature] + 1
            )
            unreachable = (
                accumulate(left[feature_bins])
                | accumulate(right[feature_bins][::-1])[::-1]
            )
            unreachable[-1] = excluded_if_missing[split_feature]
            self._masks[split_feature] = ~unreachable

    def reached(self, bin_indices: np.ndarray) -> np.ndarray:
        """Return the exit leaf's bit position per (word, row), or 64 if it is not in that word."""
        positions = np.empty((len(self.values), bin_indices.shape[1]), np.uint8)
        batch_size = _WORDS_PER_STEP // max(len(self.values), 1) + 1
        for start in range(0, bin_indices.shape[1], batch_size):
            batch = positions[:, start : start + batch_size].T
            reachable = np.full(batch.shape, ~np.uint64(0))
            for feature, masks in self._masks.items():
                reachable &= masks.take(
                    bin_indices[feature, start : start + batch_size], axis=0
                )
            batch[:] = np.bitwise_count(~reachable & (reachable - 1))
        return positions

    def total(self, bin_indices: np.ndarray) -> np.ndarray:
        """Sum each row's exit leaf values across all trees."""
        return sum(map(np.take, self.values, self.reached(bin_indices)))


def _word_masks(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split leaf ranges at word boundaries; return each segment's range index, word and bitmask."""
    first_word = starts // _WORD_BITS
    n_segments = (starts + lengths - 1) // _WORD_BITS - first_word + 1
    range_index = np.repeat(np.arange(len(starts)), n_segments)
    word = (
        np.arange(len(range_index))
        - (np.cumsum(n_segments) - n_segments - first_word)[range_index]
    )
    bounds = (
        np.stack([starts[range_index], (starts + lengths)[range_index]])
        - word * _WORD_BITS
    )
    start_mask, stop_mask = ~np.uint64(0) << bounds.clip(0, _WORD_BITS).astype(
        np.uint64
    )
    return range_index, word, start_mask ^ stop_mask
