"""Byte-level BPE encoding (via the ``tokenizers`` library) and decoding over Arrow batches.

A byte-level vocabulary maps every byte to a printable character, so any text can be encoded, and
a token may contain only part of a UTF-8 character.
"""

import base64
import json
import os
from collections.abc import Callable, Iterator, Mapping
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from bandcast.llm.arrays import (
    Strings,
    is_utf8_continuation,
    is_ascii_space,
    list_array,
    lengths_to_offsets,
    owners,
    chunk_segments,
    struct_array,
    make_text_udf,
)

# Each distinct word is encoded once per slice, so larger slices save work but use about 25 times
# their size in memory. Encoding and decoding run in two Python workers of the same task.
ENCODING_SLICE_BYTES = 4 << 20
DECODING_SLICE_TOKENS = 1 << 18
_WORDS_PER_INPUT = 256
_INPUTS_PER_CALL = 256
# Bytes that map to themselves: the visible Latin-1 characters.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_MARKER_BYTES = (0x80, 0x81, 0x9A, 0xC2)

# Maps texts to a flat array of token ids and each text's offsets into that array.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def byte_characters() -> dict[int, str]:
    """Return the byte-to-character mapping. Unprintable bytes map to U+0100 onwards, in order."""
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    remapped = {byte: chr(256 + index) for index, byte in enumerate(unprintable)}
    return {byte: chr(byte) for byte in _PRINTABLE_BYTES} | remapped


class ByteBpe:
    """A byte-level BPE tokenizer. Special token strings in the input are treated as plain text."""

    def __init__(self, model: models.BPE):
        self.tokenizer = Tokenizer(model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        vocabulary = self.tokenizer.get_vocab()
        byte_to_char = byte_characters()
        if not vocabulary.keys() >= set(byte_to_char.values()):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        to_latin_1 = {ord(character): byte for byte, character in byte_to_char.items()}
        self.token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            self.token_bytes[token_id] = token.translate(to_latin_1).encode("latin-1")

    @classmethod
    def load(cls, name: str, tokenizer_dir: str | None = None) -> "ByteBpe":
        """Load a ``tokenizers`` JSON file or a ``.tiktoken`` rank file from the driver's disk.

        ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
        """
        path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
        content = path.read_text("utf-8")
        if path.suffix == ".tiktoken":
            lines = (line.split() for line in content.splitlines() if line)
            return cls.from_ranks(
                {base64.b64decode(token): int(rank) for token, rank in lines}
            )
        config = json.loads(content)
        pre_tokenizer = {"use_regex": True} | (config["pre_tokenizer"] or {})
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if config["normalizer"] or any(
            pre_tokenizer.get(key) != expected[key] for key in expected
        ):
            raise ValueError(f"{name} is not a plain byte-level BPE tokenizer.")
        return cls(Tokenizer.from_str(content).model)

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "ByteBpe":
        """Build a tokenizer from merge ranks. Words already in the vocabulary skip merging."""
        byte_to_char = byte_characters()

        def to_token_string(token: bytes) -> str:
            return token.decode("latin-1").translate(byte_to_char)

        merge_candidates = (
            _last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
        )
        merges = [
            tuple(map(to_token_string, pair))
            for pair in merge_candidates
            if len(pair) == 2
        ]
        vocabulary = {to_token_string(token): rank for token, rank in ranks.items()}
        return cls(models.BPE(vocabulary, merges, ignore_merges=True))

    def token_lengths(self) -> np.ndarray:
        return np.array([len(token) for token in self.token_bytes], np.int32)

    def encoder(self, spark: SparkSession) -> Encoder:
        """Broadcast the fixed-size vocabulary and return an encoder for use on executors."""
        broadcast = spark.sparkContext.broadcast((self.tokenizer, self.token_lengths()))
        return lambda texts: _encode(Strings.of(texts), *broadcast.value)


def encode_texts(
    documents: DataFrame, bpe: ByteBpe, with_offsets: bool = True
) -> DataFrame:
    """Tokenize ``text`` and add a ``tokens`` struct with its ``ids``, without special tokens.

    If ``with_offsets`` is set, the struct also has ``starts`` and ``ends``: each token's span in
    code points. A character split across tokens is included in each of their spans. Ties between
    equally ranked merges go to the leftmost.

    Null and empty texts produce no tokens, and long texts are never truncated. Rows are encoded
    independently, so duplicates get identical tokens and empty input returns no rows. Other
    columns pass through unchanged, including nulls; an existing ``tokens`` column is replaced.
    """
    encode = bpe.encoder(documents.sparkSession)
    token_lengths = bpe.token_lengths()
    fields = ("ids", "starts", "ends") if with_offsets else ("ids",)

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = encode(texts)
        columns = [ids]
        if with_offsets:
            columns += _character_spans(Strings.of(texts), token_lengths[ids], offsets)
        return struct_array(
            **{n: list_array(offsets, c) for n, c in zip(fields, columns)}
        )

    schema = ", ".join(f"{name} array<int>" for name in fields)
    tokenize = make_text_udf(tokenize_batch, schema, ENCODING_SLICE_BYTES)
    return documents.withColumn("tokens", tokenize(F.make_valid_utf8("text")))


def decode_tokens(
    df: DataFrame, bpe: ByteBpe, ids_col: str = "tokens.ids"
) -> DataFrame:
    """Decode a column of token ids, adding ``decoded_bytes`` and ``decoded_text``.

    Token bytes are concatenated before UTF-8 decoding, which restores characters split across
    tokens. A character truncated at either end of the sequence is preserved in the bytes and
    becomes U+FFFD in the text. Null lists, null ids and unknown ids decode to empty output.
    """
    broadcast = df.sparkSession.sparkContext.broadcast(
        pa.array(bpe.token_bytes, pa.binary())
    )

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk in chunk_segments(_list_offsets(id_lists), DECODING_SLICE_TOKENS):
                yield _decode(id_lists[chunk], broadcast.value)

    decoded = df.withColumn("decoded_bytes", decode(ids_col))
    return decoded.withColumn(
        "decoded_text", F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    )


def _decode(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    in_vocabulary = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
    tokens = token_bytes.take(pc.if_else(in_vocabulary, ids, None)).fill_null(b"")
    return pc.binary_join(list_array(_list_offsets(id_lists), tokens), b"")


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def _last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Return the pair whose BPE merge produces ``token``, or more parts if it is unreachable.

    No merge crosses the boundaries of a token that gets built, so the pair is the same in any word.
    """
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        pairs = (left + right for left, right in pairwise(parts))
        candidates = [
            (ranks[pair], i, pair) for i, pair in enumerate(pairs) if pair in ranks
        ]
        if not candidates:
            break
        _, i, pair = min(candidates)
        parts[i : i + 2] = [pair]
    return parts


def _encode(
    texts: Strings, tokenizer: Tokenizer, token_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into words, encode each distinct word once, and gather the ids in text order."""
    is_boundary = _word_ends(texts.data)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = Strings(texts.data, boundaries).to_arrow().dictionary_encode()
    distinct_words = Strings.of(words.dictionary)
    ids = _encode_words(distinct_words, tokenizer)
    word_offsets = np.searchsorted(
        lengths_to_offsets(token_lengths[ids]), distinct_words.offsets
    )
    ordered_ids = list_array(word_offsets, ids).take(words.indices)
    offsets = ordered_ids.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)]
    return ordered_ids.values.to_numpy(), offsets.astype(np.int64)


def _encode_words(words: Strings, tokenizer: Tokenizer) -> np.ndarray:
    """Encode words to a flat id array. Adjacent words that cannot merge share a tokenizer input."""
    # Each task gets one core, so tokenizer threads would only contend with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    starts_input = ~_word_ends(words.data)[words.offsets]
    starts_input[::_WORDS_PER_INPUT] = True
    inputs = (
        Strings(words.data, words.offsets[starts_input])
        .to_arrow()
        .cast("string")
        .to_pylist()
    )
    encodings = chain.from_iterable(
        tokenizer.encode_batch_fast(
            inputs[i : i + _INPUTS_PER_CALL], add_special_tokens=False
        )
        for i in range(0, len(inputs), _INPUTS_PER_CALL)
    )
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions 0 to ``len(data)`` where ASCII whitespace follows non-whitespace.

    The byte-level pre-tokenizer regex always ends a match there and never looks across it.
    """
    is_space = is_ascii_space(data)
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = is_space[1:] & ~is_space[:-1]
    for marker in _UNICODE_SPACE_MARKER_BYTES:
        is_word_end[2:-1] &= (data[:-2] != marker) | (data[1:-1] < 0x80)
    return is_word_end


def _character_spans(
    texts: Strings, lengths: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Convert token byte lengths to start and end code point offsets within each text."""
    char_counts = lengths_to_offsets(~is_utf8_continuation(texts.data)).astype(np.int32)
    bounds = lengths_to_offsets(lengths)
    text_starts = char_counts[texts.offsets][owners(offsets)]
    return [
        char_counts[bounds[:-1] + 1] - 1 - text_starts,
        char_counts[bounds[1:]] - text_starts,
    ]
