"""Direct file I/O from Spark tasks, on any filesystem supported by Arrow."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from playmart.storage.files import Folder


def create_output_folder(spark: SparkSession, location: str) -> str:
    """Create a job's output folder and return its full path. Raise if it is not empty."""
    folder = Folder(spark, location)
    if folder.names():
        raise FileExistsError(f"{folder.location} is not empty")
    folder.make_subfolder(".")
    return folder.location


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``path`` on success, so task retries are safe."""
    fs, fs_path = _resolve_filesystem(path)
    temp_path = f"{fs_path.rpartition('/')[0]}/_{uuid4().hex}.pending"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme, separator, rest = path.partition(":/")
    if not separator:
        return FileSystem.from_uri(path)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(rest, safe='/:@')}"
    )
