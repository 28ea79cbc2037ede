"""Convert ARC files to WARC, deduplicating payloads across the collection.

Tasks stream whole files one record at a time. Only digests and headers are shuffled, not payloads.
"""

import gzip
from collections.abc import Callable, Iterator
from hashlib import sha1, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, struct

from playmart.llm import warc
from playmart.llm.arc import ArcReader, open_archive, split_http
from playmart.llm.files import create_file, create_output_folder
from playmart.llm.tasks import map_batches, map_groups, get_shuffle_partitions
from playmart.operators.joins import lookup, union_all
from playmart.storage.scratch import materialize

_BATCH_BYTES = 4 << 20
_RECORD_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "declared_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "truncated": "warc-truncated",
}


def convert_archives(
    archives: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
    compression_level: int = 4,
) -> DataFrame:
    """Convert the ARC file at each ``path`` to a ``.warc.gz`` file in ``output_dir``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the capture with the lowest
    ``precedence`` keeps the payload and the others become revisit records that refer to it.
    ``precedence`` may use ``url``, ``date`` and ``http_head``, and defaults to the date. Ties are
    broken by path and offset. Empty payloads are kept.

    Null paths are ignored, duplicate paths are converted once, and empty input produces no files.
    Returns one row per output file with ``path``, ``source``, ``n_records``, ``n_revisits`` and
    ``skipped_bytes`` (bytes that could not be parsed as a record).
    """
    output_dir = create_output_folder(archives.sparkSession, output_dir)
    files = archives.select("path").dropna().distinct()
    schema = "path string, offset long, url string, date string, http_head string, digest binary"

    def index_captures(path: str, stream):
        for capture in ArcReader(stream):
            head, payload = split_http(capture.content)
            if len(payload) >= min_revisit_bytes:
                metadata = path, capture.offset, capture.url, capture.date
                yield *metadata, head.decode("latin-1"), sha256(payload).digest()

    def convert_file(rows: pa.Table):
        revisits = dict(zip(rows["offset"].to_pylist(), rows["original"].to_pylist()))
        summary = _convert_archive(
            rows["path"][0].as_py(), revisits, output_dir, compression_level
        )
        return [[value] for value in summary]

    captures = materialize(_map_files(files, index_captures, schema))
    rank = (col("date") if precedence is None else precedence).alias("rank")
    canonical = F.min(
        struct(rank.isNull().alias("last"), rank, "path", "offset", "url", "date")
    )
    originals = captures.groupBy("digest").agg(
        canonical.alias("original"), count("*").alias("copies")
    )
    revisits = lookup(
        captures, originals.filter("copies > 1"), ["digest"], "inner"
    ).filter("path != original.path OR offset != original.offset")
    work_items = union_all([revisits.select("path", "offset", "original"), files])
    out_schema = "path string, source string, n_records long, n_revisits long, skipped_bytes long"
    # A separate grouping key stops Spark from reusing and coalescing the small shuffle on path.
    work_items = work_items.withColumn("file", struct("path"))
    return materialize(map_groups(work_items, "file", convert_file, out_schema))


def read_warc(files: DataFrame) -> DataFrame:
    """Read the WARC records at each ``path``, splitting ``http_head`` from ``payload``."""

    def parse_records(path: str, stream):
        for fields, block in warc.read_records(stream):
            is_http = fields.get("content-type", "").startswith("application/http")
            head, payload = split_http(block) if is_http else (b"", block)
            yield path, *map(fields.get, _RECORD_FIELDS.values()), head.decode(
                "latin-1"
            ), payload

    string_fields = ", ".join(
        f"{name} string" for name in ("path", *_RECORD_FIELDS, "http_head")
    )
    return _map_files(
        files.select("path"), parse_records, f"{string_fields}, payload binary"
    )


def with_originals(records: DataFrame) -> DataFrame:
    """Join each revisit to the record it refers to, added as the ``original`` struct column."""
    originals = records.select(
        col("record_id").alias("wanted"), struct("*").alias("original")
    )
    join_key = coalesce("refers_to", concat(lit("none for "), "record_id"))
    return lookup(records.withColumn("wanted", join_key), originals, ["wanted"]).drop(
        "wanted"
    )


def _convert_archive(
    source: str, revisits: dict, output_dir: str, compression_level: int
) -> tuple:
    stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
    filename = f"{stem}-{sha1(source.encode()).hexdigest()[:16]}.warc.gz"
    n_records = n_revisits = 0
    with open_archive(source) as stream, create_file(
        f"{output_dir}/{filename}"
    ) as target:
        reader = ArcReader(stream)
        target.write(
            gzip.compress(
                warc.build_warcinfo_record(source, reader.description, filename),
                mtime=0,
            )
        )
        for capture in reader:
            original = revisits.get(capture.offset)
            record = warc.build_capture_record(source, capture, original)
            target.write(gzip.compress(record, compression_level, mtime=0))
            n_records, n_revisits = n_records + 1, n_revisits + bool(original)
    return (
        f"{output_dir}/{filename}",
        source,
        n_records,
        n_revisits,
        reader.skipped_bytes,
    )


def _map_files(
    files: DataFrame, parse: Callable[..., Iterator[tuple]], schema: str
) -> DataFrame:
    def read_files(batches):
        rows, batch_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_archive(path) as stream:
                for row in parse(path, stream):
                    rows.append(row)
                    batch_bytes += sum(
                        len(v) for v in row if isinstance(v, (str, bytes))
                    )
                    if batch_bytes >= _BATCH_BYTES:
                        yield map(list, zip(*rows))
                        rows, batch_bytes = [], 0
        if rows:
            yield map(list, zip(*rows))

    return map_batches(
        files.repartition(get_shuffle_partitions(files)), read_files, schema
    )
