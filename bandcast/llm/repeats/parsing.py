"""Prefix-free parsing of a block of texts.

Based on Boucher et al., "Prefix-Free Parsing for Building Big BWTs" (2019). A *trigger* is a window
of bytes selected by a rolling hash, and a *phrase* runs from one trigger to the end of the next.
Selection depends only on the window's content, so equal passages parse identically at any offset.

A window is a trigger if its first or last hash is its minimum, as in Edgar's closed syncmers
(2021). Unlike testing the hash for zero, this bounds the gap between triggers, so every substring
of the minimum match length contains a complete trigger.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from bandcast.llm.arrays import Strings, splitmix64_mix

HASHED_BYTES = 4
MIN_DEPTH = HASHED_BYTES + 1

_CHUNK_BYTES = 1 << 16
_CHUNK_PHRASES = 1 << 16


class ParseDimensions(NamedTuple):
    """Sizes derived from ``depth``, the number of leading bytes used to sort suffixes."""

    depth: int

    @property
    def window(self) -> int:
        return (self.depth + 1 + HASHED_BYTES) // 2

    @property
    def gap(self) -> int:
        """The number of consecutive windows guaranteed to include a trigger."""
        return self.window - HASHED_BYTES

    @property
    def entry(self) -> np.dtype:
        """The record dtype for a phrase occurrence and the lookahead bytes its suffixes need.

        The closing trigger starts at ``text[gap - 1]``. Suffixes start at ``text[first]`` through
        ``text[last]``, and bytes not covered by any suffix are zeroed.
        """
        text_field = ("text", np.uint8, self.gap - 1 + self.depth)
        return np.dtype(
            [("owner", np.int64), ("first", np.uint16), ("last", np.uint16), text_field]
        )


class Parse:
    """The ordered phrases of a block. Each suffix of at least ``depth`` bytes belongs to one phrase.

    Phrase ``i`` ends with the trigger at ``triggers[i]``. Its suffixes start at ``firsts[i]``
    through ``lasts[i]``, all within the text at index ``rows[i]``.
    """

    def __init__(self, texts: Strings, dims: ParseDimensions):
        self.geometry, self._data = dims, texts.data
        triggers = find_triggers(texts.data, dims)
        rows = np.searchsorted(texts.offsets, triggers, "right") - 1
        firsts = np.maximum(np.append(0, triggers + 1)[:-1], texts.offsets[rows])
        lasts = np.minimum(triggers, texts.offsets[rows + 1] - dims.depth)
        has_suffixes = firsts <= lasts
        self.triggers = triggers[has_suffixes]
        self.rows = rows[has_suffixes]
        self.firsts = firsts[has_suffixes]
        self.lasts = lasts[has_suffixes]

    def trigger_fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each phrase's closing trigger."""
        windows = self._windows(0, self.geometry.window)
        return np.concatenate(
            [hash_rows(windows[chunk]) for chunk in iter_chunks(self.triggers)]
        )

    def entries(self, phrases: np.ndarray, doc_ids: np.ndarray) -> Iterator[np.ndarray]:
        """Yield entries for the given phrases in chunks. ``doc_ids`` holds the id of each text."""
        dims = self.geometry
        lookbehind = self.geometry.gap - 1
        windows = self._windows(lookbehind, dims.depth)
        for chunk in iter_chunks(phrases):
            triggers = self.triggers[chunk]
            entries = np.empty(len(chunk), dims.entry)
            entries["owner"], entries["text"] = (
                doc_ids[self.rows[chunk]],
                windows[triggers],
            )
            entries["first"] = self.firsts[chunk] - triggers + lookbehind
            entries["last"] = self.lasts[chunk] - triggers + lookbehind
            yield zero_unused_bytes(entries, dims)

    def _windows(self, lookbehind: int, length: int) -> np.ndarray:
        """Return a zero-padded sliding window view of the bytes around each position."""
        return sliding_window_view(
            np.pad(self._data, (lookbehind, length)), lookbehind + length
        )


def find_triggers(data: np.ndarray, dims: ParseDimensions) -> np.ndarray:
    """Return the start position of each trigger."""
    positions, gap = [np.empty(0, np.int64)], dims.gap
    for start in range(0, len(data) - dims.window + 1, _CHUNK_BYTES):
        chunk = data[start : start + _CHUNK_BYTES + dims.window - 1]
        # The rolling state is the last four bytes; an odd multiplier mixes it bijectively.
        states = np.ndarray(len(chunk) - HASHED_BYTES + 1, "<u4", chunk, strides=1)
        minima = hashes = states * np.uint32(0x9E3779B1)
        covered = 0
        while covered < gap:
            step = min(covered + 1, gap - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        positions.append(
            start + np.flatnonzero((minima == hashes[:-gap]) | (minima == hashes[gap:]))
        )
    return np.concatenate(positions)


def zero_unused_bytes(entries: np.ndarray, dims: ParseDimensions) -> np.ndarray:
    """Zero the bytes not covered by any of an entry's suffixes, in place."""
    columns = np.arange(entries["text"].shape[1], dtype=np.uint16)
    ends = entries["last"] + np.uint16(dims.depth)
    entries["text"] *= (columns >= entries["first"][:, None]) & (
        columns < ends[:, None]
    )
    return entries


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of a byte matrix."""
    hashes = np.zeros(len(rows), np.uint64)
    for word in np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view("<u8").T:
        hashes = splitmix64_mix(hashes + word)
    return hashes


def as_binary(rows: np.ndarray) -> pa.Array:
    """Convert the rows of a byte matrix to fixed-size Arrow binary values for hashing and sorting."""
    data = pa.py_buffer(np.ascontiguousarray(rows).ravel())
    return pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), [None, data])


def distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct row of a byte matrix, and the inverse index of every row."""
    encoded = as_binary(rows).dictionary_encode()
    inverse = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[inverse] = np.arange(len(rows))
    return unique_idx, inverse


def iter_chunks(values: np.ndarray) -> Iterator[np.ndarray]:
    """Yield consecutive chunks of bounded size. Empty input yields a single empty chunk."""
    boundaries = [*range(0, max(len(values), 1), _CHUNK_PHRASES), len(values)]
    return (values[start:end] for start, end in pairwise(boundaries))
