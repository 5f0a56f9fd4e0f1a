"""Spark source and sink for directories of WARC archives. Each task streams its own files."""

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, length, sha2, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skygap.llm.support.files import resolve_filesystem
from skygap.llm.support.frames import text_or_empty
from skygap.llm.support.groups import select_one_per_key
from skygap.llm.support.texts import small_batches
from skygap.llm.warc.records import (
    WarcRecord,
    compress_record,
    read_records,
    format_sha1_digest,
    parse_int64,
)
from skygap.storage.folders import SharedPath

RECORD_SCHEMA = (
    "archive string, offset long, record_type string, record_id string, date string, url string, page_id long, "
    "refers_to long, payload binary, payload_bytes long, payload_digest string, fault string"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BUFFER_BYTES = 4 * 1024**2


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row and one archive per partition to a new directory, and return the record count.

    The payload is the full ``html`` in UTF-8, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` becomes the response record and the
    rest become revisit records referencing it. Null IDs rank last, and only one of any tied rows is the response.
    A null or empty ``url`` is written as ``about:blank``, and spaces and control characters in URLs are
    percent-encoded. Other columns are ignored. Empty input produces an empty directory.

    Each archive is moved to its final path only when complete, so a retried task overwrites its own file.

    Raises:
        FileExistsError: If the output directory is not empty.
    """
    output_path = SharedPath(pages_df.sparkSession, output_dir)
    if output_path.names():
        raise FileExistsError(output_dir)
    output_path.make_folder()
    output_uri = output_path.qualified()
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        rows = (
            row
            for batch in small_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        members = (
            _build_gzip_member(row, output_uri, f"{filename}#{index}", date)
            for index, row in enumerate(rows)
        )
        yield pa.record_batch(
            {"records": [_write_archive(members, output_uri, filename)]}
        )

    # The bitwise complement sorts IDs in descending order and, unlike negation, cannot overflow.
    page = struct(
        isnull("page_id").alias("anonymous"),
        expr("~page_id AS complement"),
        "page_id",
        "url",
    )
    payloads_df = pages_df.select(
        page.alias("page"), text_or_empty("html").cast("binary").alias("payload")
    )
    flagged_df = select_one_per_key(
        payloads_df.withColumn("content", sha2("payload", 256)), "content", "page"
    )
    records_df = flagged_df.withColumn(
        "revisit", ~col("won") & (length("payload") >= min_revisit_bytes)
    )
    return (
        records_df.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def read_warc(spark: SparkSession, input_dir: str, strict: bool = False) -> DataFrame:
    """Read the ``*.warc.gz`` files under a directory, returning one row per gzip member. See ``RECORD_SCHEMA``.

    Revisit records have no ``payload``; their ``payload_bytes`` and ``payload_digest`` describe the ``refers_to`` page.
    ``fault`` is null or one of ``corrupt_gzip``, ``truncated``, ``bad_header``, ``bad_length``, ``bad_block_digest``
    and ``bad_payload_digest``. Reading continues past a corrupt record unless ``strict`` is set, which raises an error.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for record in _read_archive(path, strict):
                rows.append(_record_to_row(path, record))
                buffered_bytes += 1024 + len(record.payload or b"")
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # Spark lists the files and partitions them by size. Only the path is selected, so their contents are not loaded.
    files_df = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files_df.select("path").mapInArrow(read_partition, schema)


def _build_gzip_member(row: dict, output_uri: str, record_key: str, date: str) -> bytes:
    page = row["page"]
    canonical_page = row["winner"]
    payload = row["payload"]
    # Derive the canonical record's ID from the payload hash so revisit records in other tasks can reference it.
    canonical_id = _record_id(output_uri, row["content"])
    headers = {
        "WARC-Type": "revisit" if row["revisit"] else "response",
        "WARC-Record-ID": (
            canonical_id if row["won"] else _record_id(output_uri, record_key)
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if row["revisit"]:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": canonical_id,
            "WARC-Refers-To-Target-URI": _escape_uri(canonical_page["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": canonical_page["page_id"],
        }
    return compress_record(
        headers, _HTTP_HEAD % len(payload) + (b"" if row["revisit"] else payload)
    )


def _record_id(output_uri: str, record_key: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{output_uri}/{record_key}').urn}>"


def _escape_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _write_archive(members: Iterator[bytes], output_uri: str, filename: str) -> int:
    first_member = next(members, None)
    if first_member is None:
        return 0
    filesystem, output_dir = resolve_filesystem(output_uri)
    temp_path = f"{output_dir}/_{uuid.uuid4().hex}.open"
    record_count = 1
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        stream.write(first_member)
        for member in members:
            stream.write(member)
            record_count += 1
    filesystem.move(temp_path, f"{output_dir}/{filename}")
    return record_count


def _read_archive(path: str, strict: bool) -> Iterable[WarcRecord]:
    filesystem, file_path = resolve_filesystem(path)
    with io.BufferedReader(
        filesystem.open_input_file(file_path), _BUFFER_BYTES
    ) as stream:
        for record in read_records(stream):
            if strict and record.fault:
                raise ValueError(f"{record.fault} at byte {record.offset} of {path}")
            yield record


def _record_to_row(path: str, record: WarcRecord) -> dict:
    headers, payload = record.headers, record.payload
    digest = headers.get("warc-payload-digest") or (
        None if payload is None else format_sha1_digest(payload)
    )
    return {
        "archive": path,
        "offset": record.offset,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "date": headers.get("warc-date"),
        "url": headers.get("warc-target-uri"),
        "page_id": parse_int64(headers.get("page-id")),
        "refers_to": parse_int64(headers.get("refers-to-page-id")),
        "payload": payload,
        "payload_bytes": (
            parse_int64(record.http_headers.get("content-length"))
            if payload is None
            else len(payload)
        ),
        "payload_digest": digest and digest.rpartition(":")[2],
        "fault": record.fault,
    }
