"""Remove passages that also occur in a document with a smaller id.

Documents are hash-partitioned into blocks, and the suffix array is partitioned into buckets by
trigger. Blocks and buckets exchange messages in two request-response rounds:

1. Blocks count their triggers, and buckets aggregate the counts. A phrase whose trigger occurs only
   once in the corpus cannot have a duplicate suffix, so it is excluded from the sort.
2. Blocks send their remaining phrases. Each bucket sorts its dictionary and its parse, combines
   them into corpus order, and reports the suffixes that also occur under a smaller id.

Hashes are used only for partitioning; matches are determined by comparing bytes. The documents are
shuffled once, and all three passes over the blocks reuse that exchange.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bandcast.llm.arrays import (
    Strings,
    is_utf8_continuation,
    list_array,
    lengths_to_offsets,
    segment_sums,
    struct_array,
)
from bandcast.llm.repeats.blocks import (
    HOT,
    SHARED,
    TRIGGER_COUNT,
    UNIQUE,
    Block,
    SharedPhrases,
)
from bandcast.llm.repeats.parcels import MESSAGE_SCHEMA, pack, unpack_messages
from bandcast.llm.repeats.parsing import MIN_DEPTH, ParseDimensions
from bandcast.llm.repeats.suffix_order import find_duplicate_suffixes
from bandcast.llm.rows import cast_to_schema, unnest_columns, nest_columns

MAX_DEPTH = 1_024
# Above this many blocks, a task processes multiple blocks sequentially.
MAX_TASKS = 200_000

_ADDED_SCHEMA = (
    "n_bytes long, removed_spans array<struct<start long, end long>>, kept_bytes binary"
)
_BYTE_DTYPE = np.dtype(np.uint8)


@dataclass(frozen=True)
class RepeatSettings:
    min_bytes: int = 50
    # Remove a character only if all its bytes are covered, so the output remains valid UTF-8.
    whole_characters: bool = False
    # These two settings limit task memory without affecting the result. Every block writes to every
    # bucket, so on a large corpus use the largest blocks that fit in memory to reduce shuffling.
    block_bytes: int = 4 << 20
    hot_trigger_count: int = 10_000


def remove_repeats(
    documents: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur under a smaller ``doc_id``.

    ``text`` is replaced by ``n_bytes``, its UTF-8 length; ``removed_spans``, the maximal removed
    spans as (start, end) byte offsets; and ``kept_bytes``, the remaining bytes. Matches are computed
    on the original input, never cross document boundaries, and may overlap.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Duplicates
    within a document or between rows with the same id are retained. Null ids sort last. Each text
    is parsed by a single task, regardless of length. Empty input gives empty output. Other input
    columns are preserved under any name, unless an added column replaces them.
    """
    if not MIN_DEPTH <= settings.min_bytes <= MAX_DEPTH:
        raise ValueError(f"min_bytes must be between {MIN_DEPTH} and {MAX_DEPTH}.")
    added_schema = StructType.fromDDL(_ADDED_SCHEMA)
    text = F.col("text").cast("string").cast("binary")
    nested_df = nest_columns(
        documents,
        ["text", *added_schema.names],
        doc_id=F.col("doc_id").cast("long"),
        text=text,
    )
    n_bytes = nested_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(n_bytes / settings.block_bytes), parallelism)
    plan = _ShufflePlan(settings, ParseDimensions(settings.min_bytes), n_blocks)

    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")
    blocks = plan.deal(nested_df.withColumn("block", block_id), "block")
    frequencies = plan.trigger_frequencies(blocks)
    duplicate_flags = plan.suffix_verdicts(blocks, frequencies)
    schema = StructType([nested_df.schema["row"], *added_schema])
    return unnest_columns(
        plan.cut(blocks, frequencies, duplicate_flags, schema), added_schema.names
    )


@dataclass(frozen=True)
class _ShufflePlan:
    """The shuffle stages between ``n_blocks`` blocks and the same number of buckets."""

    settings: RepeatSettings
    geometry: ParseDimensions
    n_blocks: int

    def deal(self, df: DataFrame, key: str = "receiver") -> GroupedData:
        return df.repartitionById(min(self.n_blocks, MAX_TASKS), key).groupBy(key)

    def trigger_frequencies(self, blocks: GroupedData) -> DataFrame:
        """Return messages with the corpus-wide frequency class of each block's triggers."""

        def count_triggers(documents: pa.Table) -> pa.Table:
            records, buckets = self._parse(documents).count_triggers()
            return pack(records, documents["block"][0].as_py(), buckets)

        def aggregate_counts(messages: pa.Table) -> pa.Table:
            records, senders = unpack_messages(messages, TRIGGER_COUNT)
            trigger_idx = (
                pa.array(records["fingerprint"]).dictionary_encode().indices.to_numpy()
            )
            totals = np.bincount(trigger_idx, records["count"])[trigger_idx]
            conditions = [totals == 1, totals <= self.settings.hot_trigger_count]
            frequencies = np.select(conditions, [UNIQUE, SHARED], HOT).astype(
                _BYTE_DTYPE
            )
            return pack(frequencies, messages["receiver"][0].as_py(), senders)

        return self.deal(
            blocks.applyInArrow(count_triggers, MESSAGE_SCHEMA)
        ).applyInArrow(aggregate_counts, MESSAGE_SCHEMA)

    def suffix_verdicts(self, blocks: GroupedData, frequencies: DataFrame) -> DataFrame:
        """Return messages flagging the suffixes of each block that also occur under a smaller id."""

        def emit_phrases(documents: pa.Table, messages: pa.Table) -> pa.Table:
            shared = SharedPhrases(
                self._parse(documents), unpack_messages(messages, _BYTE_DTYPE).records
            )
            return pack(shared.entries, documents["block"][0].as_py(), shared.buckets)

        def flag_duplicates(messages: pa.Table) -> pa.Table:
            entries, senders = unpack_messages(messages, self.geometry.entry)
            is_duplicate = find_duplicate_suffixes(entries, self.geometry)
            return pack(is_duplicate, messages["receiver"][0].as_py(), senders)

        phrases = blocks.cogroup(self.deal(frequencies)).applyInArrow(
            emit_phrases, MESSAGE_SCHEMA
        )
        return self.deal(phrases).applyInArrow(flag_duplicates, MESSAGE_SCHEMA)

    def cut(
        self,
        blocks: GroupedData,
        frequencies: DataFrame,
        duplicate_flags: DataFrame,
        schema: StructType,
    ) -> DataFrame:
        """Remove the flagged duplicates. Re-parsing a block is cheaper than persisting its parse."""

        def deduplicate_block(documents: pa.Table, messages: pa.Table) -> pa.Table:
            block = self._parse(documents)
            is_flag_message = pc.field("is_verdict")
            shared = SharedPhrases(
                block,
                unpack_messages(messages.filter(~is_flag_message), _BYTE_DTYPE).records,
            )
            is_duplicate = unpack_messages(
                messages.filter(is_flag_message), np.dtype(bool)
            ).records
            is_start = shared.repeated_starts(
                is_duplicate.reshape(-1, self.geometry.gap)
            )
            spans = _covered_spans(block.texts, is_start, self.settings)
            columns = {
                "row": block.documents["row"],
                **_remove_spans(block.texts, *spans),
            }
            return cast_to_schema(pa.table(columns), schema)

        responses = frequencies.withColumn("is_verdict", F.lit(False)).union(
            duplicate_flags.withColumn("is_verdict", F.lit(True))
        )
        return blocks.cogroup(self.deal(responses)).applyInArrow(
            deduplicate_block, schema
        )

    def _parse(self, documents: pa.Table) -> Block:
        return Block(documents, self.geometry, self.n_blocks)


def _covered_spans(
    texts: Strings, is_start: np.ndarray, settings: RepeatSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the matches starting at the flagged bytes into maximal spans within each text."""
    boundaries = np.flatnonzero(np.diff(is_start, prepend=False, append=False))
    starts = boundaries[::2]
    ends = boundaries[1::2] - 1 + settings.min_bytes
    rows = np.searchsorted(texts.offsets, starts, "right")
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    if settings.whole_characters:
        is_continuation = np.append(is_utf8_continuation(texts.data), False)
        for _ in range(3):
            starts = starts + is_continuation[starts]
            ends = ends - is_continuation[ends]
    return starts[starts < ends], ends[starts < ends]


def _remove_spans(
    texts: Strings, starts: np.ndarray, ends: np.ndarray
) -> dict[str, pa.Array]:
    """Remove spans, given as offsets into the shared text buffer, and return the added columns."""
    offsets = np.searchsorted(starts, texts.offsets)
    n_bytes = np.diff(texts.offsets)
    text_starts = np.repeat(texts.offsets[:-1], np.diff(offsets))
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    deduplicated = Strings(
        texts.data[keep_mask],
        lengths_to_offsets(n_bytes - segment_sums(ends - starts, offsets)),
    )
    spans = struct_array(start=starts - text_starts, end=ends - text_starts)
    return {
        "n_bytes": pa.array(n_bytes),
        "removed_spans": list_array(offsets, spans),
        "kept_bytes": deduplicated.to_arrow(),
    }
