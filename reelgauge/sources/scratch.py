"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from reelgauge.session import is_local, lent_settings
from reelgauge.sources.files import Folder
from reelgauge.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A materialised table's shuffle files are never reused, so clean them up once it is written.
_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_materialised_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@cache
def _get_run_folder(spark: SparkSession, shared_folder: str) -> str:
    return Folder(spark, shared_folder).add_temporary_folder("reelgauge")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to the temp folder in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise ValueError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch folder, which is deleted on application exit."""
    return f"{_get_run_folder(spark, get_shared_folder(spark))}/{label}-{uuid.uuid4().hex[:12]}"


def materialise(rows: DataFrame, label: str, **write_options) -> DataFrame:
    """Write rows to scratch storage and read them back to truncate lineage and get size statistics.

    `write_options` are passed to `write_table`.
    """
    path = new_scratch_path(rows.sparkSession, label)
    with lent_settings(rows.sparkSession, _FREE_SHUFFLE_FILES):
        materialised = write_table(rows, path, **write_options)
    _materialised_paths[materialised] = path
    return materialised


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by `materialise`. They must not be read afterwards."""
    for table in tables:
        folder, _, name = _materialised_paths.pop(table).rpartition("/")
        Folder(table.sparkSession, folder).remove(name)


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for output `name` under `output_dir`, or a scratch path if that is unset."""
    return f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
