"""NumPy views of Arrow batches, for vectorized rather than row-by-row processing."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Small enough for a slice's working arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 20


class Strings(NamedTuple):
    """Byte strings in a contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> "Strings":
        """Create a view of an Arrow string or binary array, treating nulls as empty strings."""
        if not len(values):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        large_array = pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        )
        return large_array.cast(pa.binary())


class Words(NamedTuple):
    """Dictionary-encoded words from a batch of texts split on ASCII whitespace."""

    texts: Strings  # each text with a newline appended
    starts: np.ndarray  # byte offset of each word in ``texts.data``
    ends: np.ndarray
    offsets: np.ndarray  # text ``i`` has the words ``offsets[i]:offsets[i + 1]``
    codes: np.ndarray  # each word's index in ``vocabulary``
    vocabulary: pa.Array

    @classmethod
    def of(cls, values: pa.Array) -> "Words":
        texts = Strings.of(
            pc.binary_join_element_wise(values.fill_null(b""), b"", b"\n")
        )
        boundaries = np.flatnonzero(np.diff(is_ascii_space(texts.data), prepend=True))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        words_and_spaces = Strings(
            texts.data, np.append(boundaries, len(texts.data))
        ).to_arrow()
        encoded = words_and_spaces.take(
            np.arange(0, len(boundaries), 2)
        ).dictionary_encode()
        offsets = np.searchsorted(starts, texts.offsets)
        return cls(
            texts, starts, ends, offsets, encoded.indices.to_numpy(), encoded.dictionary
        )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of whole texts, cast to binary."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_slices(texts, slice_bytes))
            # Workers are reused and would otherwise retain the memory of their largest batch.
            pa.default_memory_pool().release_unused()

    # Catalyst would inline a deterministic UDF into every filter and expression using its result.
    udf = F.arrow_udf(map_slices, return_type).asNondeterministic()
    return lambda text: udf(text.cast("string").cast("binary"))


def iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    """Iterate over consecutive slices of about ``slice_bytes`` without splitting any text."""
    return (
        texts[chunk].cast(pa.binary())
        for chunk in chunk_segments(Strings.of(texts).offsets, slice_bytes)
    )


def chunk_segments(offsets: np.ndarray, chunk_size: int) -> list[slice]:
    """Group whole, consecutive segments into chunks of about ``chunk_size`` elements."""
    boundaries = np.flatnonzero(np.diff(offsets[:-1] // chunk_size)) + 1
    return [slice(*bounds) for bounds in pairwise([0, *boundaries, len(offsets) - 1])]


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def enumerate_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment index and position in that segment."""
    offsets = lengths_to_offsets(lengths)
    segment_ids = owners(offsets)
    return segment_ids, np.arange(offsets[-1]) - offsets[segment_ids]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values per segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first position and every position where any key changes."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def pair_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Factorize (left, right) pairs into dense zero-based codes. Inputs must be below 2**31."""
    return pd.factorize((left.astype(np.int64) << 32) + right)[0]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
