"""A versioned table with atomic commits, built on plain files.

Data is written to new, immutable subfolders called parts. Each version has a small manifest file
listing the table's parts, so an interrupted write leaves the previous version intact. A table
supports one writer at a time and any number of readers.
"""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelgauge.sources.files import Folder
from reelgauge.sources.tables import create_local_df

_VERSION_PREFIX = "_version-"
_DATA_PREFIX = "data-"
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
}


class VersionedTable:
    """Manages a table's parts and versions. A missing folder is treated as an empty table."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._format = file_format
        self._options = _FORMAT_OPTIONS[file_format]
        self._folder = Folder(spark, path)
        self._made_here: set[str] = set()

    def _versions(self) -> list[str]:
        return [
            name for name in self._folder.names() if name.startswith(_VERSION_PREFIX)
        ]

    def _parts_of(self, version: str) -> list[str]:
        return json.loads(self._folder.read_text(version))

    def _in_use(self) -> set[str]:
        """Return the entries used by the last two versions; the older may still have readers."""
        versions = self._versions()[-2:]
        parts = {part for version in versions for part in self._parts_of(version)}
        return {*versions, *parts, *(part.partition("/")[0] for part in parts)}

    def _partitions(self, name: str) -> list[str]:
        return [f"{name}/{child}" for child in self._folder.names(name) if "=" in child]

    def version(self) -> int:
        """Return the current version number, which equals the number of commits."""
        versions = self._versions()
        return int(versions[-1].removeprefix(_VERSION_PREFIX)) if versions else 0

    def parts(self) -> list[str]:
        """List the parts in the current version."""
        versions = self._versions()
        return self._parts_of(versions[-1]) if versions else []

    def read(self, parts: Sequence[str]) -> DataFrame:
        """Read the given parts into a DataFrame."""
        if not parts:
            return create_local_df(self._spark, [], self._schema)
        paths = [f"{self._path}/{part}" for part in parts]
        return self._spark.read.load(paths, self._format, self._schema, **self._options)

    def write(self, df: DataFrame, partition_by: str | None = None) -> list[str]:
        """Write one new part, or one per value of `partition_by`, for a later `commit`."""
        name = f"{_DATA_PREFIX}{uuid.uuid4().hex}"
        df.write.save(
            f"{self._path}/{name}",
            self._format,
            partitionBy=partition_by,
            **self._options,
        )
        parts = self._partitions(name) if partition_by else [name]
        self._made_here.update([name, *parts])
        return parts

    def commit(self, parts: Sequence[str]) -> None:
        """Commit `parts` as a new version and delete obsolete files written by this instance."""
        version = f"{_VERSION_PREFIX}{self.version() + 1:012d}"
        self._folder.add_text(version, json.dumps(list(parts)))
        self._made_here.add(version)
        for name in self._made_here - self._in_use():
            self._folder.remove(name)
            self._made_here.remove(name)

    def unused(self) -> list[str]:
        """List orphaned paths from earlier runs. Deleting them is left to the table's owner."""
        names = self._folder.names()
        data_dirs = [name for name in names if name.startswith(_DATA_PREFIX)]
        partitions = [part for name in data_dirs for part in self._partitions(name)]
        orphaned = {*self._versions(), *data_dirs, *partitions} - self._in_use()
        return [f"{self._path}/{name}" for name in sorted(orphaned)]
