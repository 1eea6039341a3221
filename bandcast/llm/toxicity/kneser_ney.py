"""Interpolated Kneser-Ney language models for two text classes, with shared lower orders.

The models are byte-level, so they need no vocabulary and generalise across inflections of a stem.
Highest-order n-grams are counted per class. The discounted probability mass goes to lower orders
that are shared by both classes and built from continuation counts. A phrase that is rare in both
classes therefore gets nearly the same probability from each and barely affects the ratio.

Each n-gram is packed into an integer, with its last byte least significant. A *table* holds either
one class's highest order or one shared lower order. The table id is the top byte of each key.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandcast.llm.arrays import (
    Strings,
    lengths_to_offsets,
    owners,
    run_starts,
    iter_slices,
)
from bandcast.sources.workspace import staged

ORDER = 5
DISCOUNT = 0.75
# Each distinct n-gram is counted or looked up once per slice.
NGRAM_SLICE_BYTES = 2 << 20

_TABLE_SHIFT = 56
_SPACE = ord(" ")


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte of the normalised texts, and the index of its text.

    Texts are lowercased, and each run of non-letter ASCII characters is collapsed to one space.
    Each text is left-padded with spaces and has one trailing space after its last word.
    """
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    data, offsets = Strings.of(pc.binary_join_element_wise(lowercased, "", " "))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    keep_mask = is_letter | np.roll(is_letter, 1)
    data = np.where(is_letter, data, np.uint8(_SPACE))[keep_mask]
    offsets = lengths_to_offsets(keep_mask)[offsets]

    grams, lagged_bytes = data.astype(np.int64), data
    text_starts = offsets[offsets < len(data)]
    for lag in range(1, ORDER):
        lagged_bytes = np.roll(lagged_bytes, 1)
        lagged_bytes[text_starts] = _SPACE
        grams |= lagged_bytes.astype(np.int64) << (8 * lag)
    return grams, owners(offsets)


def word_starts(grams: np.ndarray) -> np.ndarray:
    """Return each word's start index in the ``ngrams`` output. Words include the trailing space."""
    return np.flatnonzero((grams >> 8) & 0xFF == _SPACE)


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Aggregate (group, text) rows into (group, gram, count). Expects only a few integer groups."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch["group"].unique().to_pylist():
                group_texts = batch["text"].filter(pc.equal(batch["group"], group))
                slice_counts = [
                    pc.value_counts(ngrams(s)[0])
                    for s in iter_slices(group_texts, NGRAM_SLICE_BYTES)
                ]
                table = pa.Table.from_struct_array(pa.chunked_array(slice_counts))
                sums = table.group_by("values", use_threads=False).aggregate(
                    [("counts", "sum")]
                )
                groups = np.full(len(sums), group, np.int32)
                columns = {
                    "group": groups,
                    "gram": sums["values"],
                    "count": sums["counts_sum"],
                }
                yield from pa.table(columns).to_batches()

    utf8_texts = texts.select("group", F.make_valid_utf8("text").alias("text"))
    partial_counts = utf8_texts.mapInArrow(
        count_partition, "group int, gram long, count long"
    )
    return partial_counts.groupBy("group", "gram").agg(F.sum("count").alias("count"))


class ClassModels(NamedTuple):
    """Discounted n-gram probabilities sorted by key, and the backoff weight of each context."""

    keys: np.ndarray
    probabilities: np.ndarray
    contexts: np.ndarray
    backoff_weights: np.ndarray

    @classmethod
    def estimate(cls, counts: DataFrame, max_entries: int) -> "ClassModels":
        """Estimate all tables on the cluster from (label, gram, count), with labels 0 and 1.

        At most ``max_entries`` n-grams are collected. If there are more, the rarest are pruned and
        their probability mass goes to the next lower order, so every distribution still sums to 1.
        """
        # A context has at most 256 continuations, which bounds the window partition size.
        context_total = F.sum("count").over(Window.partitionBy(F.shiftright("key", 8)))
        discounted = ((F.col("count") - DISCOUNT) / context_total).alias("probability")
        with staged(_table_counts(counts).select("*", discounted)) as entries:
            frequent_entries = entries.where(
                F.col("count") > _find_pruning_threshold(entries, max_entries)
            )
            table = (
                frequent_entries.select("key", "probability").toArrow().sort_by("key")
            )
        keys, probabilities = (column.to_numpy() for column in table.columns)
        context_starts = np.flatnonzero(run_starts(keys >> 8))
        backoff_weights = 1 - np.add.reduceat(probabilities, context_starts)
        return cls(keys, probabilities, keys[context_starts] >> 8, backoff_weights)

    def predict(self, grams: np.ndarray) -> list[np.ndarray]:
        """Return P(last byte | context) for each n-gram, under labels 0 and 1."""
        lower_order_probs = np.full(len(grams), 1 / 256)
        for order in range(1, ORDER):
            lower_order_probs = self._interpolate(
                order, grams % 256**order, lower_order_probs
            )
        return [
            self._interpolate(ORDER + label, grams, lower_order_probs)
            for label in (0, 1)
        ]

    def _interpolate(
        self, table_id: int, grams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        codes, keys = pd.factorize(grams | (table_id << _TABLE_SHIFT), sort=True)
        discounted_probs = _look_up(self.keys, self.probabilities, keys, 0.0)
        backoff_weights = _look_up(self.contexts, self.backoff_weights, keys >> 8, 1.0)
        return discounted_probs[codes] + backoff_weights[codes] * lower_order_probs


def _table_counts(counts: DataFrame) -> DataFrame:
    """Return (key, count) for all tables. Lower orders count distinct preceding bytes."""
    highest_order = counts.select(
        _key(ORDER + F.col("label"), F.col("gram")).alias("key"), "count"
    )
    left_extensions = [
        F.struct(
            _key(F.lit(order), F.col("gram") % 256**order).alias("key"),
            (F.shiftright("gram", 8 * order) % 256).alias("byte_before"),
        )
        for order in range(1, ORDER)
    ]
    lower_orders = (
        counts.select(F.inline(F.array(*left_extensions)))
        .distinct()
        .select("key", F.lit(1))
    )
    return (
        highest_order.union(lower_orders)
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def _find_pruning_threshold(entries: DataFrame, max_entries: int) -> int:
    """Return the lowest count that at most ``max_entries`` entries exceed.

    Collects one row per distinct count: fewer than sqrt(2 * ORDER * n) rows for n input bytes.
    """
    frequencies = entries.groupBy("count").agg(F.count("*").alias("entries")).toArrow()
    frequencies = frequencies.sort_by([("count", "descending")])
    exceeds_limit = np.cumsum(frequencies["entries"].to_numpy()) > max_entries
    return int(frequencies["count"].to_numpy()[exceeds_limit].max(initial=0))


def _key(table_id: Column, gram: Column) -> Column:
    return F.shiftleft(table_id.cast("long"), _TABLE_SHIFT) + gram


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(query_keys), default)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)
