"""Tests for ARC to WARC conversion. All archives, including the corrupt ones, are synthetic."""

import gzip
import io
from base64 import b32encode
from hashlib import sha1

import pytest

from playmart.llm import warc
from playmart.llm.arc import ArcReader
from playmart.llm.archives import convert_archives, read_warc, with_originals
from playmart.operators.rows import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
LARGE_PAYLOAD = (
    b"\r\n\r\nWARC/1.1\nhttp://inner/ 1.2.3.4 19990101000000 text/html 5\n\xff\x00"
    * 90_000
)
PAYLOAD_AT_LIMIT = b"x" * 1000


def make_archive_record(version, url, date, content, content_type="text/html"):
    v2_fields = " 200 - - 77 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {content_type}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def opening(version):
    version_block = (
        f"{version} 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
    )
    return make_archive_record(
        version,
        "filedesc://old.arc",
        "19960923142103",
        version_block.encode(),
        "text/plain",
    )


def paths(spark, *files):
    return with_conflicting_columns(
        create_literal_df(spark, [(f and str(f),) for f in files], "path string")
    )


def test_arc_v1_and_v2_round_trip_with_duplicates_as_revisits(spark, tmp_path):
    v1_records = [
        opening(1),
        make_archive_record(
            1, "http://a/late", "20010203040506", HTTP_HEADER + LARGE_PAYLOAD
        ),
        make_archive_record(
            1,
            "http://a/with space",
            "199901020304",
            HTTP_HEADER,
            "text/html; charset=x",
        ),
        make_archive_record(
            1, "http://a/small", "19990102030405", HTTP_HEADER + PAYLOAD_AT_LIMIT[1:]
        )
        * 2,
        make_archive_record(
            1, "http://a/tie", "19990102030405", HTTP_HEADER + PAYLOAD_AT_LIMIT
        )
        * 2,
    ]
    v2_records = [
        opening(2),
        make_archive_record(
            2, "http://b/early", "19981231235959", HTTP_HEADER + LARGE_PAYLOAD
        ),
        b"no header\n",
        make_archive_record(2, "dns:b", "19981231235959", b"192.0.2.7", "text/dns"),
        make_archive_record(
            2, "http://b/cut", "19981231235959", HTTP_HEADER + b"abcdef"
        )[:-4],
    ]
    plain_path = tmp_path / "one file.arc"
    gzip_path = tmp_path / "two.arc.gz"
    plain_path.write_bytes(b"".join(v1_records))
    gzip_path.write_bytes(b"".join(map(gzip.compress, v2_records)))

    files_df = convert_archives(
        paths(spark, plain_path, gzip_path, plain_path, None), str(tmp_path / "out")
    )
    assert_same_rows(
        files_df.drop("path"), [(str(plain_path), 6, 2, 0), (str(gzip_path), 3, 0, 10)]
    )
    records = with_originals(read_warc(files_df)).collect()
    assert len({row.record_id for row in records}) == len(records) == 11
    captures = [row for row in records if row.record_type != "warcinfo"]
    assert_same_rows(
        [
            (
                row.url,
                row.record_type,
                row.date,
                row.payload,
                row.original and row.original.url,
            )
            for row in captures
        ],
        [
            ("http://a/late", "revisit", "2001-02-03T04:05:06Z", b"", "http://b/early"),
            ("http://a/with%20space", "response", "1999-01-02T03:04:00Z", b"", None),
            *[
                (
                    "http://a/small",
                    "response",
                    "1999-01-02T03:04:05Z",
                    PAYLOAD_AT_LIMIT[1:],
                    None,
                )
            ]
            * 2,
            (
                "http://a/tie",
                "response",
                "1999-01-02T03:04:05Z",
                PAYLOAD_AT_LIMIT,
                None,
            ),
            ("http://a/tie", "revisit", "1999-01-02T03:04:05Z", b"", "http://a/tie"),
            ("http://b/early", "response", "1998-12-31T23:59:59Z", LARGE_PAYLOAD, None),
            ("dns:b", "resource", "1998-12-31T23:59:59Z", b"192.0.2.7", None),
            ("http://b/cut", "response", "1998-12-31T23:59:59Z", b"abc", None),
        ],
    )
    for row in captures:
        payload = (row.original or row).payload
        assert (
            row.declared_digest == f"sha1:{b32encode(sha1(payload).digest()).decode()}"
        )
        assert bool(row.truncated) == (row.url == "http://b/cut")


def test_empty_input_returns_no_records(spark, tmp_path):
    assert read_warc(convert_archives(paths(spark), str(tmp_path))).collect() == []


@pytest.mark.parametrize("content", [b"", b"WARC/1.1\r\n", opening(3)])
def test_rejects_unsupported_formats(content):
    with pytest.raises(ValueError, match="ARC"):
        ArcReader(io.BytesIO(content))


def test_detects_corrupt_record():
    (capture,) = ArcReader(
        io.BytesIO(
            opening(1)
            + make_archive_record(1, "http://a/", "20010203", HTTP_HEADER + b"abc")
        )
    )
    record = warc.build_capture_record("old.arc", capture)
    with pytest.raises(ValueError, match="damaged"):
        list(warc.read_records(io.BytesIO(record.replace(b"\nabc", b"\nabd"))))
