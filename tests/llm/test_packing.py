import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from bandcast.llm import jobs, packing
from bandcast.llm.packing import assemble_sequences, best_fit, pack_chunks
from bandcast.session import create_small_df
from tests.llm.corpus import (
    create_documents_df,
    preserves_conflicting_columns,
    make_edge_case_documents,
    records,
    read_parquet_records,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def plain_pieces():
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{jobs.PACKING_VOCABULARY}"
    )
    tokenizer.encode_special_tokens = True

    def iter_chunks(rows):
        for doc_id, text in rows:
            ids = np.array(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
            )
            ends = sorted(range(len(ids), 0, -1024))
            for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
                yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()

    return iter_chunks


def count_valid_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row["offset"], row["length"])):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def pack(spark, lengths, capacity):
    df = with_conflicting_columns(
        create_small_df(spark, zip(lengths), "length int"), "offset"
    )
    return records(pack_chunks(df, capacity))


def test_best_fit_selects_tightest_bin():
    assert best_fit([5, 7, 3, 4, 2, 1], 10) == ([0, 1, 1, 0, 4, 0], [0, 0, 7, 5, 0, 9])


def test_merges_underfull_bins_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_GROUP_ITEMS", 40)
    rng = random.Random(0)
    lengths = [rng.randint(1, 9) for _ in range(800)]
    actual = pack(spark, lengths, 2_000)
    assert sorted(row["length"] for row in actual) == sorted(lengths)
    assert count_valid_sequences(actual, 2_000) <= math.ceil(sum(lengths) / 2_000) + 1


def test_unmergeable_bins_are_not_shuffled_to_single_task(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_GROUP_ITEMS", 50)
    group_counts, pack_level = [], packing._pack_level
    monkeypatch.setattr(
        packing,
        "_pack_level",
        lambda *args: group_counts.append(args[1]) or pack_level(*args),
    )
    assert count_valid_sequences(pack(spark, [6] * 400, 10), 10) == 400
    assert group_counts == [8]


def test_invalid_lengths_get_null_sequence_id(spark):
    actual = pack(spark, [None, -1, 11, 0, 10, 5, 5], 10)
    assert {row["length"] for row in actual if row["sequence_id"] is None} == {
        None,
        -1,
        11,
    }
    assert (
        count_valid_sequences([row for row in actual if row["offset"] is not None], 10)
        == 2
    )
    assert preserves_conflicting_columns(actual)


def test_edge_case_documents_round_trip_through_sequences(spark, plain_pieces):
    rows = [*make_edge_case_documents(), (20, " a" * 1_023), (21, " a" * 1_024)]
    chunks_df = jobs.tokenize_and_chunk_documents(
        with_conflicting_columns(create_documents_df(spark, rows), "pieces")
    )
    packed_df = pack_chunks(chunks_df, 1_024)
    actual = records(packed_df)
    assert sorted((tuple(row.values())[:5] for row in actual), key=str) == sorted(
        plain_pieces(rows), key=str
    )
    sequences = {
        row["sequence_id"]: row["ids"] for row in records(assemble_sequences(packed_df))
    }
    assert len(sequences) == count_valid_sequences(actual, 1_024)
    for row in actual:
        assert sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])


def test_empty_input_returns_no_sequences(spark):
    assert (
        records(
            pack_chunks(
                jobs.tokenize_and_chunk_documents(create_documents_df(spark, [])), 1_024
            )
        )
        == []
    )


def test_packing_job_sequence_count_is_near_lower_bound(
    spark, medium_dir, plain_pieces
):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_records(medium_dir, "documents")
    ]
    actual = records(jobs.packed_documents(spark, medium_dir))
    expected = [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in plain_pieces(rows)]
    assert sorted(tuple(row.values())[:5] for row in actual) == sorted(expected)
    assert (
        count_valid_sequences(actual, 1_024)
        < 1.01 * sum(row["length"] for row in actual) / 1_024
    )
