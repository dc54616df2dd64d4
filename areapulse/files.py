"""Cluster file system utilities for the small metadata files stored alongside the data."""

import uuid
from collections.abc import Callable
from functools import cached_property, partial
from urllib.parse import SplitResult, unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"

# Maps PyArrow S3 options to the equivalent Hadoop settings under "fs.s3a".
_S3_SETTINGS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}


class ClusterPath:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.text = str(path)
        self._path = getattr(spark._jvm, _PATH_CLASS)(self.text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def matched_size(self) -> int:
        """Treat this path as a glob and return the total size in bytes of all matching files and directories."""
        matches = self._system.globStatus(self._path) or ()
        return sum(
            self._system.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def last_match(self) -> str | None:
        """Treat this path as a glob and return the name of the last match in sort order, or None if there is none."""
        matches = self._system.globStatus(self._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: str) -> None:
        """Rename this path. Raise ``FileExistsError`` if the target exists or the rename fails."""
        destination = ClusterPath(self._spark, target)
        if destination.exists() or not self._system.rename(
            self._path, destination._path
        ):
            raise FileExistsError(f"cannot move {self.text} to {target}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self) -> bytes:
        """Return the first non-blank line of the file, reading at most the first 64 KiB."""
        stream = self._system.open(self._path)
        try:
            return next(
                filter(bytes.strip, bytes(stream.readNBytes(64 << 10)).splitlines()),
                b"",
            )
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        parent_dir = self.text.rpartition("/")[0]
        temp_path = ClusterPath(self._spark, f"{parent_dir}/_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self.text)


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list the ``path``, ``length`` and ``modificationTime`` of data files without opening them."""
    return spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a metadata hash that changes when a file at or under ``paths`` is added, removed or rewritten."""
    return str(list_files(spark, *paths).selectExpr("bit_xor(xxhash64(*))").first()[0])


class TaskFolder:
    """A directory that Python tasks read and write directly, for formats that have no Spark writer.

    It is created on the driver and serialized to the tasks, which access it via PyArrow with the session's settings.
    Mounted directories, HDFS and S3 are supported. Any other scheme fails fast in the constructor.
    """

    def __init__(self, spark: SparkSession, directory: str):
        uri = urlsplit(str(directory))
        if not uri.scheme:
            uri = urlsplit(ClusterPath(spark, directory).uri())
            uri = uri._replace(path=unquote(uri.path))
        self._connect, self._root = _resolve_filesystem(spark, uri)

    def write(self, name: str, content: bytes) -> None:
        """Write to a temporary file and rename it when complete, so that task retries are safe."""
        temp_path = f"{self._root}/_draft-{uuid.uuid4().hex}"
        self._system.create_dir(self._root)
        with self._system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        self._system.move(temp_path, f"{self._root}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self._system.open_input_file(f"{self._root}/{name}")

    @cached_property
    def _system(self) -> fs.FileSystem:
        return self._connect()


def _resolve_filesystem(
    spark: SparkSession, uri: SplitResult
) -> tuple[Callable[[], fs.FileSystem], str]:
    """Return a factory that tasks call to connect to the URI's file system, and the path within that file system."""
    if uri.scheme == "file":
        return fs.LocalFileSystem, uri.path
    if uri.scheme in ("s3", "s3a"):
        conf = spark._jsc.hadoopConfiguration()
        options = {
            option: conf.get(f"fs.s3a.bucket.{uri.netloc}.{setting}")
            or conf.get(f"fs.s3a.{setting}")
            or None
            for option, setting in _S3_SETTINGS.items()
        }
        return partial(fs.S3FileSystem, **options), uri.netloc + uri.path
    if uri.scheme in ("hdfs", "viewfs"):
        prefix = "spark.hadoop."
        spark_conf = spark.sparkContext.getConf().getAll()
        conf = {
            key.removeprefix(prefix): value
            for key, value in spark_conf
            if key.startswith(prefix)
        }
        host = f"{uri.scheme}://{uri.hostname}" if uri.hostname else "default"
        return (
            partial(fs.HadoopFileSystem, host, uri.port or 0, extra_conf=conf),
            uri.path,
        )
    raise ValueError(
        f"tasks cannot open {uri.scheme}:// folders; use a mounted folder, HDFS or S3"
    )
