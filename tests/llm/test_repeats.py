import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bandcast.llm import jobs
from bandcast.llm.arrays import Strings
from bandcast.llm.repeats.parsing import ParseDimensions, Parse
from bandcast.llm.repeats.removal import RepeatSettings, remove_repeats
from bandcast.llm.repeats.suffix_order import sort_suffixes
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    create_documents_df,
    preserves_conflicting_columns,
    make_edge_case_documents,
    generate_text,
    records,
    read_parquet_records,
    with_conflicting_columns,
)


def brute_force_remove_repeats(rows, min_bytes):
    """Map each (doc_id, text) to its removed spans and remaining bytes."""
    results, first_seen = {}, {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for offset in range(len(data) - min_bytes + 1):
            if (
                first_seen.setdefault(data[offset : offset + min_bytes], doc_id)
                != doc_id
            ):
                mask[offset : offset + min_bytes] = b"\1" * min_bytes
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", mask)
        ]
        results[doc_id, text] = spans, bytes(
            byte for byte, removed in zip(data, mask) if not removed
        )
    return results


def assert_matches_brute_force(spark, rows, repeat_settings):
    df = create_documents_df(spark, rows).withColumn("original", F.col("text"))
    actual = records(
        remove_repeats(with_conflicting_columns(df, "n_bytes"), repeat_settings)
    )
    expected = brute_force_remove_repeats(rows, repeat_settings.min_bytes)
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    for row in actual:
        assert (row["removed_spans"], row["kept_bytes"]) == expected[
            row["doc_id"], row["original"]
        ]
        assert row["n_bytes"] == len((row["original"] or "").encode())


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=150), min_size=1, max_size=4), st.integers(5, 60)
)
def test_suffix_order_from_dictionary_and_parse_matches_naive_sort(texts, depth):
    texts, dimensions = [text.encode() for text in texts * 2], ParseDimensions(depth)
    parse = Parse(Strings.of(pa.array(texts)), dimensions)
    chunks = parse.entries(np.arange(len(parse.triggers)), np.arange(len(texts)))
    entries = np.concatenate(list(chunks))
    order = sort_suffixes(entries, dimensions)
    actual = [
        bytes(entries["text"][i, pos : pos + depth])
        for i, pos in zip(order.entry, order.column)
    ]
    expected = sorted(
        text[pos:][:depth] for text in texts for pos in range(len(text) - depth + 1)
    )
    assert actual == expected
    assert list(order.is_new) == [a != b for a, b in zip([None, *expected], expected)]


@pytest.mark.parametrize(
    "length, hot_count", [(50, 10_000), (50, 2), (9, 20), (101, 5)]
)
def test_spliced_passages_match_brute_force(spark, length, hot_count):
    rng = random.Random(length)
    source = generate_text(rng, 300) + "ab" * 90 + "\0" * 120 + generate_text(rng, 100)

    def sample_passage():
        start = rng.randrange(len(source))
        return source[start : start + length + rng.choice([-1, 0, 1, 40])] + rng.choice(
            ["", "#"]
        )

    rows = [
        (rng.randrange(500), "".join(sample_passage() for _ in range(4)))
        for _ in range(150)
    ]
    repeat_settings = RepeatSettings(
        length, block_bytes=4_000, hot_trigger_count=hot_count
    )
    assert_matches_brute_force(spark, rows, repeat_settings)


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_handles_edge_case_documents(spark, rows):
    assert_matches_brute_force(spark, rows, RepeatSettings())


def test_whole_characters_option_preserves_utf8_boundaries(spark):
    shared = generate_text(random.Random(0), 20)
    df = create_documents_df(spark, [(1, f"ĩ{shared}漢"), (2, f"é{shared}漣")])
    deduped_df = remove_repeats(df, RepeatSettings(whole_characters=True)).orderBy(
        "doc_id"
    )
    assert [row["kept_bytes"].decode() for row in records(deduped_df)] == [
        f"ĩ{shared}漢",
        "é漣",
    ]


def test_repeats_job_matches_brute_force_and_scans_input_once(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_records(medium_dir, "documents")
    ]
    report_df = jobs.repeated_passages(spark, medium_dir)
    rows_by_id = {row.doc_id: row for row in report_df.collect()}
    assert len(rows_by_id) == len(rows)
    for (doc_id, text), (spans, kept_bytes) in brute_force_remove_repeats(
        rows, 50
    ).items():
        size = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert rows_by_id[doc_id] == (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            digest,
        )
    final_plan = get_physical_plan(report_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1
