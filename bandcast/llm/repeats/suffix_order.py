"""Build the corpus suffix order from the suffix arrays of the dictionary and the parse.

A corpus suffix is a phrase suffix followed by the rest of the parse. Each phrase suffix contains
exactly one trigger, at its end, so the set is prefix-free. Corpus suffixes can therefore be sorted
by phrase suffix, with ties broken by the parse suffix that follows. Bytes are compared once per
distinct phrase, regardless of its frequency; the corpus order itself requires only an integer
sort.
"""

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from bandcast.llm.arrays import enumerate_segments, lengths_to_offsets, run_starts
from bandcast.llm.repeats.parsing import ParseDimensions, as_binary, distinct_rows


class SuffixArray(NamedTuple):
    """Sorted suffixes, each starting at ``entries["text"][entry, column]``."""

    entry: np.ndarray
    column: np.ndarray
    is_new: (
        np.ndarray
    )  # True if the first ``depth`` bytes differ from the previous suffix


def sort_suffixes(entries: np.ndarray, dims: ParseDimensions) -> SuffixArray:
    """Sort all suffixes of the entries by their first ``depth`` bytes."""
    phrase_end = dims.gap - 1 + dims.window
    starts = entries["first"].astype(np.int64)
    dictionary_ranks, phrase_offsets = _rank_dictionary(
        entries["text"][:, :phrase_end], starts, dims
    )
    parse_order, parse_classes = _sort_parse(entries["text"][:, phrase_end:])

    parse_rank, suffix_offset = enumerate_segments(
        (entries["last"] - starts + 1)[parse_order]
    )
    entry_idx = parse_order[parse_rank]
    rank = dictionary_ranks[phrase_offsets[entry_idx] + suffix_offset]
    column_of_rank = np.empty(len(dictionary_ranks), np.int16)
    column_of_rank[rank] = starts[entry_idx] + suffix_offset

    sorted_keys = np.sort(rank << 32 | parse_rank)
    rank = sorted_keys >> 32
    parse_rank = sorted_keys & 0xFFFFFFFF
    column = column_of_rank[rank]
    lookahead_length = column + (dims.depth - phrase_end)
    is_new = run_starts(rank, parse_classes[lookahead_length, parse_rank])
    return SuffixArray(parse_order[parse_rank], column, is_new)


def find_duplicate_suffixes(entries: np.ndarray, dims: ParseDimensions) -> np.ndarray:
    """Flag, by entry and column, suffixes whose first ``depth`` bytes occur under a smaller owner id."""
    suffixes = sort_suffixes(entries, dims)
    doc_ids = entries["owner"][suffixes.entry]
    starts = np.flatnonzero(suffixes.is_new)
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, starts), np.diff(starts, append=len(doc_ids))
    )
    is_duplicate = np.zeros((len(entries), dims.gap), bool)
    is_duplicate[suffixes.entry, suffixes.column] = doc_ids > min_doc_ids
    return is_duplicate


def _rank_dictionary(
    phrases: np.ndarray, starts: np.ndarray, dims: ParseDimensions
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inverse suffix array of the distinct phrases, and each phrase's offset into it.

    Equal suffixes of different phrases get the same rank.
    """
    length_keys = starts.astype(np.uint16).view(np.uint8).reshape(-1, 2)
    unique_idx, inverse = distinct_rows(np.hstack([phrases, length_keys]))
    n_suffixes = dims.gap - starts[unique_idx]
    phrase_idx, suffix_offset = enumerate_segments(n_suffixes)
    padded = np.pad(phrases[unique_idx], ((0, 0), (0, dims.gap - 1)))
    suffixes = sliding_window_view(padded, phrases.shape[1], axis=1)
    suffixes = as_binary(
        suffixes[phrase_idx, starts[unique_idx][phrase_idx] + suffix_offset]
    )
    ranks = pc.rank(suffixes, tiebreaker="dense").to_numpy().astype(np.int64) - 1
    return ranks, lengths_to_offsets(n_suffixes)[inverse]


def _sort_parse(lookahead: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array of the parse by sorting the bytes that follow each phrase.

    Also return equivalence classes: row ``n`` groups the sorted suffixes by their first ``n`` bytes.
    """
    lookahead = np.pad(lookahead, ((0, 0), (1, 0)))
    order = pc.sort_indices(as_binary(lookahead)).to_numpy().astype(np.int64)
    sorted_bytes = lookahead[order].T
    differs = np.logical_or.accumulate(
        np.diff(sorted_bytes, prepend=sorted_bytes[:, :1]) != 0, axis=0
    )
    return order, np.cumsum(differs, axis=1, dtype=np.int32)
