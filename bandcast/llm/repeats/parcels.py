"""Serialization of NumPy records for bulk shuffles: one compressed row per sender-receiver pair."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from bandcast.llm.arrays import run_starts

MESSAGE_SCHEMA = "receiver int, sender int, records binary"
_ARROW_SCHEMA = pa.schema(
    {"receiver": pa.int32(), "sender": pa.int32(), "records": pa.binary()}
)


class ReceivedRecords(NamedTuple):
    """Records sorted by sender, in their original order within each sender."""

    records: np.ndarray
    senders: np.ndarray


def pack(records: np.ndarray, sender: int, receivers: np.ndarray) -> pa.Table:
    """Compress records into one message per receiver. Records must be sorted by receiver."""
    compress = zstandard.ZstdCompressor(level=1).compress
    starts = np.flatnonzero(run_starts(receivers))
    spans = pairwise([*starts, len(records)])
    payloads = [compress(records[start:end].tobytes()) for start, end in spans]
    return pa.table(
        [receivers[starts], [sender] * len(starts), payloads], schema=_ARROW_SCHEMA
    )


def unpack_messages(messages: pa.Table, dtype: np.dtype) -> ReceivedRecords:
    """Decompress and deserialize the messages for a single receiver.

    If one response is sent back per record, the responses arrive in request order.
    """
    messages = messages.sort_by("sender")
    payloads = list(
        map(zstandard.ZstdDecompressor().decompress, messages["records"].to_pylist())
    )
    counts = [len(payload) // dtype.itemsize for payload in payloads]
    senders = np.repeat(messages["sender"].to_numpy(), counts)
    return ReceivedRecords(np.frombuffer(b"".join(payloads), dtype), senders)
