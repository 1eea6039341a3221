"""Word shingling, min-max signatures and exact Jaccard similarity for a batch of texts.

A text's shingle set holds its distinct n-grams of ``size`` words, with ASCII letters lowercased.
A shorter text has a single shingle of all its words, and a text with no words has an empty set.
"""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from bandcast.llm.arrays import (
    Strings,
    Words,
    enumerate_segments,
    splitmix64_mix,
    pair_codes,
    run_starts,
)

_DENSE_COLUMNS = 4_096


class ShingleSets(NamedTuple):
    """Sorted shingle hashes per text. Set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> "ShingleSets":
        words = _lower_case_words(texts)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        hashes, text_ids = _shingles(
            words, word_hashes, size, lambda acc, x: splitmix64_mix(acc) + x
        )
        hashes = splitmix64_mix(hashes)
        boundary_ids = np.arange(len(texts) + 1)
        for start, end in pairwise(np.searchsorted(text_ids, boundary_ids).tolist()):
            hashes[start:end].sort()
        is_first = run_starts(text_ids, hashes)
        return cls(hashes[is_first], np.searchsorted(text_ids[is_first], boundary_ids))

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        spans = pairwise(self.offsets.tolist())
        return [xxhash.xxh3_128_digest(self.hashes[start:end]) for start, end in spans]

    def signatures(self, n_permutations: int, seed: int) -> np.ndarray:
        """Return each set's minimum and maximum hash per permutation, or zeros for an empty set.

        Based on Ji et al., "Min-Max Hash for Jaccard Similarity" (2013). Two sets match on each
        value with probability equal to their Jaccard similarity, so one permutation gives two
        unbiased samples. The samples are negatively correlated, which lowers the variance.
        """
        values = self.hashes.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(self.offsets))
        starts = self.offsets[non_empty]
        permuted = np.empty_like(values)
        signatures = np.zeros((len(self.offsets) - 1, n_permutations, 2), np.uint32)
        coeffs = np.random.default_rng(seed).integers(
            2**32, size=(n_permutations, 2), dtype="u4"
        )
        for permutation, (multiplier, increment) in enumerate(coeffs):
            # An odd multiplier makes this a permutation of the 32-bit integers.
            np.multiply(values, multiplier | 1, out=permuted)
            permuted += increment
            signatures[non_empty, permutation, 0] = np.minimum.reduceat(
                permuted, starts
            )
            signatures[non_empty, permutation, 1] = np.maximum.reduceat(
                permuted, starts
            )
        return signatures.reshape(len(signatures), 2 * n_permutations)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH bucket key per set and band, shared by signatures that match in that band."""
    bands = signatures.reshape(len(signatures), n_bands, signatures.shape[1] // n_bands)
    keys = splitmix64_mix(np.arange(1, n_bands + 1, dtype=np.uint64))
    for position in range(bands.shape[2]):
        keys = splitmix64_mix(keys + bands[:, :, position])
    return keys.view(np.int64)


def cluster_similar_texts(texts: pa.Array, size: int, min_percent: int) -> np.ndarray:
    """Label each text with the smallest index in its connected component.

    Texts are connected if their Jaccard similarity is at least ``min_percent``. The comparison
    is exact: it uses the shingles themselves, not their hashes.
    """
    words = _lower_case_words(texts)
    codes, text_ids = _shingles(
        words, np.arange(1, len(words.vocabulary) + 1), size, pair_codes
    )
    codes, text_ids = np.divmod(
        np.sort(pd.unique(codes * len(texts) + text_ids)), len(texts)
    )
    sizes = np.bincount(text_ids, minlength=len(texts))
    is_shared = np.bincount(codes)[codes] > 1
    overlap = _count_co_occurrences(
        np.cumsum(run_starts(codes[is_shared])), text_ids[is_shared], len(texts)
    )
    adjacency = (overlap > 0) & (
        100 * overlap >= min_percent * (sizes[:, None] + sizes - overlap)
    )
    np.fill_diagonal(adjacency, True)

    labels = np.arange(len(texts))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def _lower_case_words(texts: pa.Array) -> Words:
    data, offsets = Strings.of(texts)
    return Words.of(
        Strings(np.frombuffer(data.tobytes().lower(), np.uint8), offsets).to_arrow()
    )


def _shingles(
    words: Words,
    word_values: np.ndarray,
    size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each shingle's zero-padded word values and return (shingle values, text indices)."""
    n_words = np.diff(words.offsets)
    text_ids, positions = enumerate_segments(
        np.maximum(n_words - size + 1, np.minimum(n_words, 1))
    )
    values = word_values[words.codes]
    starts = words.offsets[text_ids] + positions
    lengths = n_words[text_ids]
    shingles = values[starts]
    for offset in range(1, size):
        shingles = combine(
            shingles, values.take(starts + offset, mode="clip") * (offset < lengths)
        )
    return shingles, text_ids


def _count_co_occurrences(
    cols: np.ndarray, rows: np.ndarray, n_rows: int
) -> np.ndarray:
    """Count shared columns per row pair of a sparse binary matrix (COO, sorted by column)."""
    counts = np.zeros((n_rows, n_rows), np.int64)
    block_starts = np.flatnonzero(run_starts(cols // _DENSE_COLUMNS))
    for start, end in pairwise([*block_starts, len(cols)]):
        dense = np.zeros((n_rows, cols[end - 1] - cols[start] + 1), np.float32)
        dense[rows[start:end], cols[start:end] - cols[start]] = 1
        counts += (dense @ dense.T).astype(np.int64)
    return counts
