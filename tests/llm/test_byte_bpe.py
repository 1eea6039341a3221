import base64
import hashlib
import os
import random
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from bandcast.llm import jobs
from bandcast.llm.byte_bpe import ByteBpe, byte_characters, decode_tokens, encode_texts
from bandcast.session import create_small_df
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    create_documents_df,
    preserves_conflicting_columns,
    make_edge_case_documents,
    records,
    read_parquet_records,
    with_conflicting_columns,
)

# Pre-tokenization regex for byte-level BPE.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.load(jobs.MULTILINGUAL_VOCABULARY)


@pytest.fixture(scope="module")
def by_ranks():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], jobs.MULTILINGUAL_VOCABULARY)
        .read_text()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_edge_case_texts():
    """Generate random texts mixing contractions, Unicode scripts and all whitespace characters."""
    rng = random.Random(0)
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    fragments = [
        *whitespace,
        *"     \n'!é漢🙂٣\0́᠎​",
        "'s",
        "'ll",
        "aaa",
        "the",
        "00",
        "Ж",
    ]
    return [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(30))))
        for doc_id in range(3_000)
    ]


def test_byte_characters_match_byte_level_alphabet():
    characters = byte_characters()
    assert set(characters.values()) == set(pre_tokenizers.ByteLevel.alphabet())
    assert [characters[byte] for byte in b"a \n"] == ["a", "Ġ", "Ċ"]


def test_rank_vocabulary_matches_tiktoken_and_round_trips(spark, bpe, by_ranks):
    rng = random.Random(0)
    joined_tokens = [b"".join(rng.choices(bpe.token_bytes, k=40)) for _ in range(3_000)]
    rows = (
        make_edge_case_documents()
        + make_edge_case_texts()
        + [(0, text.decode(errors="ignore")) for text in joined_tokens]
    )
    df = with_conflicting_columns(
        create_documents_df(spark, rows), "tokens", "decoded_text"
    )
    actual = records(decode_tokens(encode_texts(df, bpe), bpe))
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    for row in actual:
        text = row["text"] or ""
        assert row["tokens"]["ids"] == by_ranks.encode_ordinary(text)
        assert (row["decoded_text"], row["decoded_bytes"]) == (text, text.encode())


def test_ids_and_offsets_match_huggingface_tokenizer(spark):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{jobs.PACKING_VOCABULARY}"
    )
    df = create_documents_df(spark, make_edge_case_texts())
    for row in records(encode_texts(df, ByteBpe.load(jobs.PACKING_VOCABULARY))):
        expected = tokenizer.encode(row["text"], add_special_tokens=False)
        tokens = row["tokens"]
        assert tokens["ids"] == expected.ids
        assert list(zip(tokens["starts"], tokens["ends"])) == expected.offsets


def test_decode_handles_truncated_characters_and_unknown_ids(spark, bpe):
    ids = [bpe.token_bytes.index(bytes([byte])) for byte in "a漢".encode()]
    id_lists = [ids, ids[:-1], [-1, ids[0], None, 10**6], [], None]
    actual = records(
        decode_tokens(
            create_small_df(spark, zip(id_lists), "ids array<int>"), bpe, "ids"
        )
    )
    assert [row["decoded_text"] for row in actual] == ["a漢", "a�", "a", "", ""]
    assert actual[1]["decoded_bytes"] == "a漢".encode()[:-1]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_round_trip_handles_empty_input_and_null_text(spark, bpe, rows):
    actual = records(
        decode_tokens(encode_texts(create_documents_df(spark, rows), bpe), bpe)
    )
    assert [row["decoded_text"] for row in actual] == [""] * len(rows)


def test_load_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteBpe.load("word_bpe_49k.json")


def test_round_trip_job_encodes_and_decodes_each_text_once(spark, small_dir, by_ranks):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in read_parquet_records(small_dir, "documents"):
        ids = by_ranks.encode_ordinary(row["text"])
        digests = hash_text(",".join(map(str, ids))), hash_text(row["text"])
        expected.append((row["doc_id"], len(ids), *digests))
    report_df = jobs.token_round_trip(spark, small_dir)
    assert get_physical_plan(report_df).count("over_slices(") == 1
    assert sorted(report_df.collect()) == sorted(expected)
