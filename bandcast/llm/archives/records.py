"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as its own gzip member."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 << 10


class Record(NamedTuple):
    fields: dict[str, str]  # header fields, keyed by lowercase name
    block: bytes


def encode_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize and compress a record, omitting fields whose value is None."""
    header_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    header = "\r\n".join(["WARC/1.1", *header_lines, f"Content-Length: {len(block)}"])
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    content = b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return compressor.compress(content) + compressor.flush()


def decode_records(stream: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield each record with its compressed offset and length. Raises on corrupt input."""
    offset, buffer = 0, stream.read(_READ_BYTES)
    while buffer:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not buffer:
                raise ValueError(
                    f"The archive ends inside the record at byte {offset}."
                )
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data or stream.read(_READ_BYTES)
        yield offset, length, _parse(b"".join(chunks), offset)
        offset += length


def http_payload(block: bytes) -> bytes:
    """Extract the HTTP message body from a record's block."""
    return block.partition(_BLANK_LINE)[2]


def _parse(content: bytes, offset: int) -> Record:
    header, _, rest = content.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or length < 0 or rest[length:] != _BLANK_LINE:
        raise ValueError(f"The gzip member at byte {offset} is not one WARC record.")
    return Record(fields, rest[:length])
