"""Write pages to WARC archives and read them back, with each task streaming its own files.

Archives can be stored on any filesystem supported by both Spark and ``pyarrow.fs``.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bandcast.llm.archives.records import (
    Record,
    decode_records,
    encode_record,
    http_payload,
)
from bandcast.operators.joins import lookup_join
from bandcast.sources.files import Files, resolve_filesystem
from bandcast.sources.workspace import staged, store

# Standard WARC profile for a revisit whose payload digest matches an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_EPOCH = datetime(1970, 1, 1)
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_MANIFEST_SCHEMA = "archive string, n_records long, n_bytes long"
_RECORD_SCHEMA = (
    "archive string, offset long, length long, record_type string, page_id long, url string, "
    "fetched_at string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


@dataclass(frozen=True)
class ArchiveSettings:
    # Smaller payloads are never deduplicated, since a revisit record would save no space.
    min_revisit_bytes: int = 100
    # Roll over to a new file once a record brings the current one to this size.
    archive_bytes: int = 1 << 30
    compression_level: int = 3


def write_archives(
    pages: DataFrame, output_dir: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write a WARC record for each row of (page_id, url, html) and optional ``fetched_at``.

    Identical payloads are deduplicated: the page with the smallest id is a ``response``, and the
    others are ``revisit`` records that refer to it. Returns the manifest (archive, n_records,
    n_bytes), which is also written to ``<output_dir>/manifest``. Each task attempt writes its own
    files, and the manifest lists only those from successful attempts.

    A null ``html`` becomes an empty payload, a missing or unparseable timestamp defaults to
    1970-01-01, and a null id or URL is omitted from the header. Spaces and control characters in
    URLs are percent-encoded. Rows that tie for the smallest id are all responses, and a page with
    a null id is never referenced. Other columns are ignored; empty input gives an empty manifest.
    """
    output_dir = Files(pages.sparkSession).qualified(output_dir)
    fetched_at = F.col("fetched_at") if "fetched_at" in pages.columns else F.lit(None)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        F.coalesce(F.unix_micros(fetched_at.try_cast("timestamp")), F.lit(0)).alias(
            "micros"
        ),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    originals = (
        captures.where(F.octet_length("payload") >= settings.min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n_pages"))
        .where(F.col("n_pages") > 1)
        .drop("n_pages")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        records = (_build_record(settings.compression_level, **row) for row in rows)
        for first_record in records:
            yield _write_archive(
                chain([first_record], records), output_dir, settings.archive_bytes
            )

    with staged(originals) as lookup:
        manifest = lookup_join(captures, lookup, ["digest"]).mapInArrow(
            write, _MANIFEST_SCHEMA
        )
        return store(manifest, f"{output_dir}/manifest")


def read_archives(manifest: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read one row per response or revisit record from the files in the ``archive`` column.

    ``offset`` and ``length`` locate the compressed record. ``payload_bytes`` and
    ``payload_digest`` (SHA-256) describe the full payload; they are computed from the stored
    bytes for responses and read from the header for revisits. For a revisit, ``refers_to`` is the
    original page id and ``payload`` is null. Files are streamed, and a corrupt file fails the job.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    schema = schema if with_payload else StructType(schema.fields[:-1])
    arrow_schema = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                for rows in _read_archive_batches(archive):
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    archives = manifest.select("archive").dropna()
    partitioned_archives = archives.repartitionByRange(
        max(archives.count(), 1), "archive"
    )
    return partitioned_archives.mapInArrow(read, schema).withColumn(
        "fetched_at", F.try_to_timestamp("fetched_at")
    )


def _build_record(
    level: int,
    page_id: int | None,
    url: str | None,
    micros: int,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    is_revisit = original is not None and original != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": (_EPOCH + timedelta(microseconds=micros)).isoformat() + "Z",
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, digest)
        fields["Refers-To-Page-ID"], fields["Payload-Length"] = original, len(payload)
    body = b"" if is_revisit else payload
    return encode_record(
        fields, _HTTP_HEADER % len(payload) + b"\r\n\r\n" + body, level
    )


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic id, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _write_archive(
    records: Iterator[bytes], output_dir: str, max_bytes: int
) -> pa.RecordBatch:
    """Write records to a new file until it reaches ``max_bytes``, and return its manifest row."""
    archive = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
    fs, path = resolve_filesystem(archive)
    fs.create_dir(path.rpartition("/")[0])
    n_records = n_bytes = 0
    with fs.open_output_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for record in records:
            n_records, n_bytes = n_records + 1, n_bytes + stream.write(record)
            if n_bytes >= max_bytes:
                break
    return pa.record_batch(
        {"archive": [archive], "n_records": [n_records], "n_bytes": [n_bytes]}
    )


def _read_archive_batches(archive: str) -> Iterator[list[dict]]:
    """Yield the captures of one archive in batches of bounded size."""
    fs, path = resolve_filesystem(archive)
    rows, n_bytes = [], 0
    with fs.open_input_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for offset, length, record in decode_records(stream):
            if record.fields.get("warc-type") in ("response", "revisit"):
                location = {"archive": archive, "offset": offset, "length": length}
                rows.append(location | _parse_capture(record))
                n_bytes += length + len(record.block)
            if n_bytes >= _BATCH_BYTES:
                yield rows
                rows, n_bytes = [], 0
    yield rows


def _parse_capture(record: Record) -> dict:
    fields = record.fields

    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    if fields["warc-type"] == "response":
        payload = http_payload(record.block)
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    else:
        payload = None
        size = get_int_field("payload-length")
        digest = fields.get("warc-payload-digest", "").partition("sha256:")[2] or None
    return {
        "record_type": fields["warc-type"],
        "page_id": get_int_field("page-id"),
        "url": fields.get("warc-target-uri"),
        "fetched_at": fields.get("warc-date"),
        "refers_to": get_int_field("refers-to-page-id"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }
