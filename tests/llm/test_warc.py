"""Test writing and reading WARC archives. The sample pages and archive corruption are synthetic."""

import base64
import gzip
import hashlib
import io
from random import Random

import pytest

from skygap.llm import queries
from skygap.llm.warc import read_warc, write_warc
from skygap.llm.warc.records import compress_record, read_records
from tests.builders import frame, values
from tests.comparison import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
VALID_RECORD = compress_record({"WARC-Type": "resource"}, b"sound")


def compute_digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0"
    large_html = Random(1).randbytes(1_500_000).hex()
    rows = [
        (1, "http://a.example/", "same"),
        (3, "http://b.example/x y\r\nPage-ID: 9", "same"),
        (None, "", "same"),
    ]
    rows += [
        (4, None, None),
        (-(2**63), "u", ""),
        (6, "u", warc_like_html),
        (6, "u", warc_like_html),
        (7, "u", large_html),
    ]
    output_dir = tmp_path / "with space"
    assert write_warc(
        with_conflicting_columns(frame(spark, PAGE_SCHEMA, rows), "payload"),
        str(output_dir),
    ) == len(rows)

    records = read_warc(spark, str(output_dir), strict=True).collect()
    referenced_ids = [3, None, 3, None, 4, None, 6, None]
    expected = [
        (
            page_id,
            "revisit" if refers_to else "response",
            refers_to,
            len((html or "").encode()),
            compute_digest(html),
        )
        for (page_id, _, html), refers_to in zip(rows, referenced_ids)
    ]
    actual = [
        (r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest)
        for r in records
    ]
    assert_same_rows(actual, expected)
    assert {r.payload.decode() for r in records if r.payload is not None} == {
        "same",
        "",
        warc_like_html,
        large_html,
    }
    urls = {r.page_id: r.url for r in records}
    assert (urls[3], urls[4]) == (
        "http://b.example/x%20y%0D%0APage-ID:%209",
        "about:blank",
    )
    assert len({r.record_id for r in records}) == len(rows)

    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in output_dir.iterdir()
    )
    response_id = next(r.record_id for r in records if r.page_id == 3)
    assert (
        decompressed.count(b"same") == 1
        and decompressed.count(f"WARC-Refers-To: {response_id}".encode()) == 2
    )
    with pytest.raises(FileExistsError):
        write_warc(frame(spark, PAGE_SCHEMA, rows), str(output_dir))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    write_warc(
        frame(spark, PAGE_SCHEMA, [(n, "u", "x" * (n // 2)) for n in range(6)]),
        str(tmp_path),
        min_revisit_bytes=2,
    )
    assert values(
        read_warc(spark, str(tmp_path)).filter("record_type = 'revisit'"),
        "page_id",
        "refers_to",
    ) == [(4, 5)]


def test_empty_input_writes_no_records(spark, tmp_path):
    output_dir = str(tmp_path / "new")
    assert (
        write_warc(frame(spark, PAGE_SCHEMA, []), output_dir)
        == read_warc(spark, output_dir).count()
        == 0
    )


def make_modified_record(old, new):
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


@pytest.mark.parametrize(
    ("member", "fault"),
    [
        (make_modified_record(b"sound", b"found"), "bad_block_digest"),
        (make_modified_record(b"Length: 5", b"Length: 4"), "bad_length"),
        (make_modified_record(b"Length: 5", b"Length: 999999999999999"), "bad_length"),
        (make_modified_record(b"Length: 5", b"Length: five"), "bad_header"),
        (make_modified_record(b"WARC/1.1", b"HTTP/1.1"), "bad_header"),
        (gzip.compress(gzip.decompress(VALID_RECORD) * 2), "bad_length"),
        (
            compress_record({"WARC-Payload-Digest": "sha1:AAAA"}, b"x"),
            "bad_payload_digest",
        ),
        (
            compress_record(
                {"WARC-Payload-Digest": f"sha256:{hashlib.sha256(b'x').hexdigest()}"},
                b"x",
            ),
            None,
        ),
        (VALID_RECORD[:-8] + bytes(8), "corrupt_gzip"),
        (b"junk" * 10_000, "corrupt_gzip"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(member, fault):
    records = list(read_records(io.BytesIO(VALID_RECORD + member + VALID_RECORD)))
    assert [(r.offset, r.fault) for r in records] == [
        (0, None),
        (len(VALID_RECORD), fault),
        (len(VALID_RECORD + member), None),
    ]


def test_reports_truncation_at_any_offset():
    for size in range(1, len(VALID_RECORD)):
        assert [
            record.fault
            for record in read_records(io.BytesIO(VALID_RECORD + VALID_RECORD[:size]))
        ] == [None, "truncated"]


def test_strict_mode_raises_on_corrupt_record(spark, tmp_path):
    (tmp_path / "damaged.warc.gz").write_bytes(
        VALID_RECORD[:-8] + bytes(8) + VALID_RECORD
    )
    assert values(read_warc(spark, str(tmp_path)), "fault") == ["corrupt_gzip", None]
    with pytest.raises(Exception, match="corrupt_gzip at byte 0"):
        read_warc(spark, str(tmp_path), strict=True).collect()


def test_round_trip_query_returns_every_page(spark, small_dir):
    pages = values(queries.read_table(spark, small_dir, "pages"), "page_id", "html")
    actual = values(
        queries.warc_round_trip(spark, small_dir), "page_id", "payload_digest"
    )
    assert sorted(actual) == sorted(
        (page_id, compute_digest(html)) for page_id, html in pages
    )
