"""Task-local processing of a single block of documents."""

import numpy as np
import pyarrow as pa

from bandcast.llm.arrays import Strings, enumerate_segments, lengths_to_offsets
from bandcast.llm.repeats.parsing import (
    ParseDimensions,
    Parse,
    zero_unused_bytes,
    distinct_rows,
    hash_rows,
    iter_chunks,
)

# Corpus-wide trigger frequency classes: occurs once, more than once, or too often for one task.
UNIQUE, SHARED, HOT = range(3)
# A 32-bit fingerprint is enough within a bucket: a collision only causes an extra phrase to be sorted.
TRIGGER_COUNT = np.dtype([("fingerprint", np.uint32), ("count", np.uint32)])

_NO_ID = np.iinfo(np.int64).max


class Block:
    """A parsed (doc_id, text) table. The parse is independent of the input row order."""

    def __init__(self, documents: pa.Table, dims: ParseDimensions, n_buckets: int):
        self.documents = documents.sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        self.texts = Strings.of(self.documents["text"].combine_chunks())
        self.owners = self.documents["doc_id"].fill_null(_NO_ID).to_numpy()
        self.parse = Parse(self.texts, dims)
        self._n_buckets = n_buckets

    def count_triggers(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a count record and a bucket id for each distinct trigger, in fingerprint order."""
        fingerprints, counts = np.unique(
            self.parse.trigger_fingerprints(), return_counts=True
        )
        records = np.empty(len(fingerprints), TRIGGER_COUNT)
        records["fingerprint"], records["count"] = (
            fingerprints.astype(np.uint32),
            counts,
        )
        return records, self.buckets(fingerprints)

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Range-partition 64-bit hashes into equal-width buckets, preserving sort order."""
        return (((hashes >> 32) * np.uint64(self._n_buckets)) >> 32).astype(np.int32)


class SharedPhrases:
    """The phrases of a block that may occur elsewhere, deduplicated into ``entries``.

    Entries are bucketed by trigger, which co-locates equal suffixes. To avoid skew, a phrase with a
    hot trigger is split into individual suffixes, each bucketed by a hash of its own bytes. In both
    cases, a bucket receives a given entry at most once per block.
    """

    def __init__(self, block: Block, frequencies: np.ndarray):
        """``frequencies`` holds the frequency class of each trigger in ``block.count_triggers()``."""
        self._block, parse = block, block.parse
        dims = parse.geometry
        fingerprints = parse.trigger_fingerprints()
        frequencies = frequencies[np.unique(fingerprints, return_inverse=True)[1]]
        self._phrases = np.flatnonzero(frequencies != UNIQUE)

        chunks, inverses = zip(
            *map(_deduplicate_entries, parse.entries(self._phrases, block.owners))
        )
        offsets = lengths_to_offsets([len(chunk) for chunk in chunks])
        self._kinds = np.concatenate(
            [inverse + offset for inverse, offset in zip(inverses, offsets)]
        )
        phrase_entries = np.concatenate(chunks)
        representatives = np.empty(len(phrase_entries), np.int64)
        representatives[self._kinds] = self._phrases

        is_hot = frequencies[representatives] == HOT
        n_parts = np.where(
            is_hot, phrase_entries["last"] - phrase_entries["first"] + 1, 1
        )
        parent, suffix_offset = enumerate_segments(n_parts)
        parts = phrase_entries[parent]
        hashes = fingerprints[representatives[parent]]
        is_split = is_hot[parent]
        hot_suffixes = parts[is_split]
        hot_suffixes["first"] = hot_suffixes["last"] = (
            hot_suffixes["first"] + suffix_offset[is_split]
        )
        parts[is_split] = zero_unused_bytes(hot_suffixes, dims)
        hashes[is_split] = hash_rows(hot_suffixes["text"])

        entries, entry_of_part = _deduplicate_entries(parts)
        buckets = np.empty(len(entries), np.int32)
        buckets[entry_of_part] = block.buckets(hashes)
        order = np.argsort(buckets, kind="stable")
        self.entries = entries[order]
        self.buckets = buckets[order]
        self._entry_of_part = np.argsort(order)[entry_of_part]
        self._first_parts = lengths_to_offsets(n_parts)[:-1]
        self._is_outranked = parts["owner"] > entries["owner"][entry_of_part]
        self._earliest = phrase_entries["owner"].copy()

    def repeated_starts(self, is_duplicate: np.ndarray) -> np.ndarray:
        """Return a per-byte mask marking the start of each substring also found in an earlier document.

        ``is_duplicate`` flags the duplicate suffixes of ``entries``, indexed by entry and column.
        """
        parse = self._block.parse
        columns = np.arange(parse.geometry.gap)
        firsts, lasts = (
            self.entries[field][self._entry_of_part, None]
            for field in ("first", "last")
        )
        present = (columns >= firsts) & (columns <= lasts)
        duplicated = is_duplicate[self._entry_of_part] | (
            present & self._is_outranked[:, None]
        )
        present, duplicated = (
            np.logical_or.reduceat(x, self._first_parts) for x in (present, duplicated)
        )

        is_start = np.zeros(len(self._block.texts.data), bool)
        for phrases, entry_idx in zip(
            iter_chunks(self._phrases), iter_chunks(self._kinds)
        ):
            is_local_dup = (
                self._block.owners[parse.rows[phrases]] > self._earliest[entry_idx]
            )
            phrase, column = np.nonzero(
                duplicated[entry_idx] | (present[entry_idx] & is_local_dup[:, None])
            )
            is_start[parse.triggers[phrases][phrase] + column - columns[-1]] = True
        return is_start


def _deduplicate_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct entries, each with its smallest owner id, and the inverse indices."""
    entry_bytes = entries.view(np.uint8).reshape(len(entries), entries.itemsize)
    unique_idx, inverse = distinct_rows(entry_bytes[:, entries["owner"].itemsize :])
    distinct = entries[unique_idx]
    doc_ids = entries["owner"][unique_idx]
    np.minimum.at(doc_ids, inverse, entries["owner"].copy())
    distinct["owner"] = doc_ids
    return distinct, inverse
