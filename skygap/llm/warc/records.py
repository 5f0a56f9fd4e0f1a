"""Read and write WARC 1.1 records, stored as one gzip member per record."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 * 1024
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass
class WarcRecord:
    """A record parsed from one gzip member. Header names are lowercase; ``fault`` is None if validation passed."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    fault: str | None = None


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format (``sha1:<base32>``)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, adding its length and block digest and omitting headers set to None."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    compressor = zlib.compressobj(wbits=_GZIP_WINDOW)
    return (
        compressor.compress(
            b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])
        )
        + compressor.flush()
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Read an archive sequentially, keeping one record in memory at a time.

    A byte range that cannot be decompressed yields one record with the fault ``corrupt_gzip`` or ``truncated``.
    Reading resumes at the next gzip member after the failed member's start. Only this recovery requires seeking.
    """
    source = _CompressedBuffer(stream)
    recovering = False
    while source.fill():
        record = WarcRecord(source.offset)
        try:
            _parse_record(io.BufferedReader(_GzipMemberReader(source)), record)
        except (zlib.error, EOFError) as error:
            if not recovering:
                yield WarcRecord(
                    record.offset,
                    fault=(
                        "truncated" if isinstance(error, EOFError) else "corrupt_gzip"
                    ),
                )
            recovering = True
            source.find_member(record.offset + 1)
        else:
            recovering = False
            yield record


class _CompressedBuffer:
    """Buffer of bytes awaiting decompression, with their file offset."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self.pending = b""
        self.offset = 0

    def fill(self) -> bool:
        self.pending = self.pending or self._stream.read(_READ_BYTES)
        return bool(self.pending)

    def leave(self, remaining: bytes) -> None:
        self.offset += len(self.pending) - len(remaining)
        self.pending = remaining

    def find_member(self, offset: int) -> None:
        self._stream.seek(offset)
        self.offset, self.pending = offset, b""
        while chunk := self._stream.read(_READ_BYTES):
            self.pending += chunk
            if (magic_index := self.pending.find(_GZIP_MAGIC)) >= 0:
                self.leave(self.pending[magic_index:])
                return
            self.leave(self.pending[1 - len(_GZIP_MAGIC) :])
        self.leave(b"")


class _GzipMemberReader(io.RawIOBase):
    """Stream that lazily decompresses the next gzip member."""

    def __init__(self, source: _CompressedBuffer) -> None:
        self._source = source
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data, inflater = b"", self._inflater
        while not data and not inflater.eof:
            if not self._source.fill():
                raise EOFError("the archive ends inside a gzip member")
            data = inflater.decompress(self._source.pending, len(buffer))
            self._source.leave(
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
        buffer[: len(data)] = data
        return len(data)


def _parse_record(member: BinaryIO, record: WarcRecord) -> None:
    """Populate ``record`` from a gzip member, reading to the end so that the gzip checksum is also verified."""
    record.fault = _read_content(member, record)
    while member.read(_READ_BYTES):
        record.fault = record.fault or "bad_length"


def _read_content(member: BinaryIO, record: WarcRecord) -> str | None:
    if not member.readline(_READ_BYTES).startswith(b"WARC/"):
        return "bad_header"
    record.headers = headers = _read_headers(member)
    length = parse_int64(headers.get("content-length"))
    if length is None or length < 0:
        return "bad_header"
    # Read in chunks so that a bad Content-Length cannot allocate more memory than the member's actual size.
    block = io.BytesIO()
    while chunk := member.read(min(length - block.tell(), 64 * _READ_BYTES)):
        block.write(chunk)
    if member.read(len(_BLANK_LINE)) != _BLANK_LINE:
        return "bad_length"

    block.seek(0)
    if headers.get("content-type", "").startswith("application/http"):
        block.readline()
        record.http_headers = _read_headers(block)
    record.payload = None if headers.get("warc-type") == "revisit" else block.read()
    if not _verify_digest(headers.get("warc-block-digest"), block.getvalue()):
        return "bad_block_digest"
    if record.payload is not None and not _verify_digest(
        headers.get("warc-payload-digest"), record.payload
    ):
        return "bad_payload_digest"
    return None


def parse_int64(text: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, returning None if it is missing or invalid."""
    if text is None or len(text) > 20 or not text.removeprefix("-").isdecimal():
        return None
    return int(text) if -(2**63) <= int(text) < 2**63 else None


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name is not None and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    return headers


def _verify_digest(digest_header: str | None, data: bytes) -> bool:
    """Check ``data`` against a base32 or hex digest. A missing digest passes; an unknown algorithm fails."""
    if digest_header is None:
        return True
    algorithm, _, expected = digest_header.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, data).digest()
    return expected == digest.hex() or expected.upper().rstrip("=") == base64.b32encode(
        digest
    ).decode().rstrip("=")
