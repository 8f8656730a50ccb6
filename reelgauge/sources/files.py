"""Driver-side and executor-side access to any file system available to the session."""

import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyarrow import fs
from pyspark.sql import SparkSession

_S3_SCHEMES = ("s3", "s3a")
# Spark writer output: part files, partition folders, markers, checksums and staging folders.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-|_SUCCESS|_temporary|__magic|spark-staging-)|\w+="
)


class Location(NamedTuple):
    """A folder's URI components and the connection options a task needs, excluding credentials."""

    scheme: str
    authority: str
    path: str
    s3_options: dict[str, str | bool]


def s3_options(get_setting: Callable[[str], str | None]) -> dict[str, str | bool]:
    """Convert Hadoop's endpoint, region, TLS and addressing settings to Arrow S3 client options."""

    def is_enabled(name: str, default: str) -> bool:
        return (get_setting(f"fs.s3a.{name}") or default).lower() == "true"

    hadoop_keys = {
        "endpoint_override": "fs.s3a.endpoint",
        "region": "fs.s3a.endpoint.region",
    }
    return {
        "scheme": "https" if is_enabled("connection.ssl.enabled", "true") else "http",
        "force_virtual_addressing": not is_enabled("path.style.access", "false"),
        **{
            option: get_setting(name)
            for option, name in hadoop_keys.items()
            if get_setting(name)
        },
    }


def connect(location: Location) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for accessing `location` from a task."""
    scheme = location.scheme
    authority = location.authority
    path = location.path.rstrip("/")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    if scheme in _S3_SCHEMES:
        return fs.S3FileSystem(**location.s3_options), authority + path
    store, root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return store, root.rstrip("/") + path


def resolve_save_mode(spark: SparkSession, path: str) -> str:
    """Return "overwrite", or raise `FileExistsError` if `path` holds anything but Spark output."""
    for name in Folder(spark, path).names():
        if not _SPARK_OUTPUT_PATTERN.match(name):
            raise FileExistsError(f"{path} is not an earlier result: it holds {name!r}")
    return "overwrite"


class Folder:
    """A Hadoop folder. As in Spark, a path without a scheme uses the default file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._make_path(path)
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._file_system = hadoop_path.getFileSystem(self._settings)
        self._path = self._file_system.makeQualified(hadoop_path)

    def _child(self, name: str):
        return self._make_path(self._path, name)

    def location(self) -> Location:
        """Return the folder's `Location`, for use with `connect`."""
        uri = self._path.toUri()
        options = s3_options(self._settings.get)
        return Location(
            uri.getScheme(), uri.getAuthority() or "", uri.getPath(), options
        )

    def names(self, subfolder: str = ".") -> list[str]:
        """List the sorted entry names in this folder or a subfolder; empty if it does not exist."""
        folder = self._child(subfolder)
        if not self._file_system.exists(folder):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._file_system.listStatus(folder)
        )

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry called `name`."""
        return self._file_system.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a small text file atomically, failing if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        final_path = self._child(name)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._file_system.exists(final_path) or not self._file_system.rename(
            temp_path, final_path
        ):
            raise FileExistsError(
                f"{final_path.toString()} was added by another writer"
            )

    def remove(self, name: str) -> None:
        """Recursively delete an entry that the caller created earlier in this run."""
        self._file_system.delete(self._child(name), True)

    def add_temporary_folder(self, prefix: str) -> str:
        """Create a unique subfolder that is deleted on application exit, and return its path."""
        folder = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(folder)
        self._file_system.deleteOnExit(folder)
        return folder.toString()
