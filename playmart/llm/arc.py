"""Reader for versions 1 and 2 of ARC, the web archive format that preceded WARC."""

import gzip
import io
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

from playmart.llm.files import open_file

# Header patterns by ARC version. Old crawlers left unescaped spaces in URLs and media types.
_HEADER_PREFIX_PATTERN = rb"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<media_type>.*?) "
_HEADER_PATTERNS = {
    b"1": re.compile(_HEADER_PREFIX_PATTERN + rb"(?P<length>\d+)\r?\n"),
    b"2": re.compile(
        _HEADER_PREFIX_PATTERN + rb"(?:\d{1,3}|-) \S+ \S+ \d+ \S+ (?P<length>\d+)\r?\n"
    ),
}
_MAX_LINE_BYTES = 1 << 20
_READ_BYTES = 1 << 24
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")


@dataclass(frozen=True)
class Capture:
    """An archived document. ``offset`` is in uncompressed bytes; ``date`` is ISO 8601 in UTC."""

    offset: int
    url: str
    ip: str
    date: str
    media_type: str
    content: bytes
    truncated: bool


class ArcReader:
    """Iterate over the captures that follow an ARC file's ``description`` record.

    Invalid header lines are skipped and counted in ``skipped_bytes``. A capture cut off by the end
    of the file is marked as truncated.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream, self.skipped_bytes = stream, 0
        line = stream.readline(_MAX_LINE_BYTES)
        self.description = self._capture(0, _HEADER_PATTERNS[b"1"].fullmatch(line))
        if not (self.description and self.description.url.startswith("filedesc:")):
            raise ValueError("this is no ARC file")
        version = self.description.content.partition(b" ")[0]
        if version not in _HEADER_PATTERNS:
            raise ValueError(f"unknown ARC version {version[:20]!r}")
        self._header = _HEADER_PATTERNS[version]

    def __iter__(self) -> Iterator[Capture]:
        while line := self._stream.readline(_MAX_LINE_BYTES):
            if line.isspace():
                continue
            offset = self._stream.tell() - len(line)
            if capture := self._capture(offset, self._header.fullmatch(line)):
                yield capture
            else:
                self.skipped_bytes += len(line)

    def _capture(self, offset: int, header: re.Match | None) -> Capture | None:
        date = header and _to_iso_date(header["date"].decode())
        if not date:
            return None
        chunks, remaining = [], int(header["length"])
        while remaining and (chunk := self._stream.read(min(remaining, _READ_BYTES))):
            chunks.append(chunk)
            remaining -= len(chunk)
        url, ip, mime = (
            header[f].decode(errors="replace") for f in ("url", "ip", "media_type")
        )
        return Capture(
            offset, url, ip, date, mime, b"".join(chunks), truncated=remaining > 0
        )


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """Open an archive as a binary stream, decompressing it if it has the gzip magic number."""
    with open_file(path) as file:
        stream = io.BufferedReader(file, 1 << 20)
        is_gzip = stream.peek(2).startswith(b"\x1f\x8b")
        yield gzip.GzipFile(fileobj=stream, mode="rb") if is_gzip else stream


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its header block (including the blank line) and payload.

    Non-HTTP content is returned entirely as payload.
    """
    if not content.startswith(b"HTTP/"):
        return b"", content
    sep = _END_OF_HTTP_HEAD.search(content)
    return (content[: sep.end()], content[sep.end() :]) if sep else (content, b"")


def _to_iso_date(digits: str) -> str | None:
    digits = digits.ljust(14, "0")
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}").isoformat() + "Z"
    except ValueError:
        return None
