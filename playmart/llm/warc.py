"""Read WARC 1.1 records (ISO 28500) and build them from ARC captures."""

import string
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from playmart.llm.arc import Capture, split_http

HTTP_RESPONSE = "application/http;msgtype=response"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def record_id(archive_path: str, offset: int) -> str:
    """Return a deterministic record id derived from the archive path and offset."""
    return f"<{uuid5(NAMESPACE_URL, f'{archive_path}#{offset}').urn}>"


def build_warcinfo_record(
    archive_path: str, arc_header: Capture, file_name: str
) -> bytes:
    """Build a file's leading ``warcinfo`` record, preserving the ARC header metadata."""
    version = arc_header.content.splitlines()[0].decode(errors="replace")
    metadata = {
        "format": "WARC File Format 1.1",
        "arc-file": arc_header.url,
        "arc-version": version,
    }
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(archive_path, arc_header.offset),
        "WARC-Date": arc_header.date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _record(fields, _encode_fields(metadata))


def build_capture_record(
    archive_path: str, capture: Capture, original: Mapping | None = None
) -> bytes:
    """Build a ``revisit`` of ``original`` if given, else a ``response`` (HTTP) or ``resource``."""
    http_headers, payload = split_http(capture.content)
    media_type = (
        capture.media_type if "/" in capture.media_type else "application/octet-stream"
    )
    fields = {
        "WARC-Type": (
            "revisit" if original else "response" if http_headers else "resource"
        ),
        "WARC-Record-ID": record_id(archive_path, capture.offset),
        "WARC-Date": capture.date,
        "WARC-Target-URI": _encode_uri(capture.url),
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": HTTP_RESPONSE if http_headers else media_type,
    }
    if capture.ip not in ("-", "0", "0.0.0.0"):
        fields["WARC-IP-Address"] = capture.ip
    if capture.truncated:
        fields["WARC-Truncated"] = "unspecified"
    if original:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = record_id(original["path"], original["offset"])
        fields["WARC-Refers-To-Target-URI"] = _encode_uri(original["url"])
        fields["WARC-Refers-To-Date"] = original["date"]
    return _record(fields, http_headers if original else capture.content)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (lowercase names) and block. Raise ``ValueError`` if corrupt."""
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, not {line[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields.get("content-length", ""))
        block = stream.read(length)
        digest = fields.get("warc-block-digest", "")
        if (
            len(block) < length
            or digest.startswith("sha1:")
            and digest != _digest(block)
        ):
            raise ValueError(f"the record {fields.get('warc-record-id')} is damaged")
        yield fields, block


def _record(fields: Mapping[str, str], block: bytes) -> bytes:
    block_fields = {"WARC-Block-Digest": _digest(block), "Content-Length": len(block)}
    return b"".join(
        [
            b"WARC/1.1\r\n",
            _encode_fields({**fields, **block_fields}),
            b"\r\n",
            block,
            b"\r\n\r\n",
        ]
    )


def _encode_fields(fields: Mapping) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode()


def _digest(content: bytes) -> str:
    return f"sha1:{b32encode(sha1(content).digest()).decode()}"


def _encode_uri(url: str) -> str:
    return quote(url, safe=string.punctuation)
