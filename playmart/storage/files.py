"""File system operations that DataFrame readers and writers do not provide."""

from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def files_digest(df: DataFrame) -> str:
    """Return a digest of the names, sizes and modification times of a DataFrame's input files."""
    spark = df.sparkSession
    files = set(df.inputFiles())
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    file_metadata = []
    # One listing per directory is far cheaper on an object store than one request per file.
    for parent in {file.rpartition("/")[0] for file in files}:
        parent_path = spark._jvm.org.apache.hadoop.fs.Path(
            spark._jvm.java.net.URI(f"{parent}/")
        )
        for status in parent_path.getFileSystem(hadoop_conf).listStatus(parent_path):
            name = status.getPath().toUri().toString().rpartition("/")[2]
            if f"{parent}/{name}" in files:
                file_metadata.append(
                    (parent, name, status.getLen(), status.getModificationTime())
                )
    return sha256(repr((sorted(files), sorted(file_metadata))).encode()).hexdigest()


class Folder:
    """A directory on any file system supported by Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(location))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._fs.makeQualified(root).toString()

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.location}/{name}"

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted non-hidden entries in ``subdir``, or an empty list if it is missing."""
        dir_path = self._entry(subdir)
        if not self._fs.exists(dir_path):
            return []
        names = (status.getPath().getName() for status in self._fs.listStatus(dir_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def make_subfolder(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._fs.mkdirs(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file with the same guarantees as :meth:`create`."""
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Atomically create a small file. Never overwrites an existing file."""
        temp_name = f"_{uuid4().hex}.pending"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Atomically move an entry within the directory. Never overwrites an existing entry."""
        target = self._entry(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._entry(name), target):
            raise FileExistsError(self.path(new_name))

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a temporary subdirectory, yield its path, and delete it on exit."""
        name = f"temporary-{uuid4().hex}"
        self.make_subfolder(name)
        try:
            yield self.path(name)
        finally:
            self._fs.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._hadoop_path(self.path(name))
