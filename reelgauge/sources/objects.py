"""Object storage helpers: select the latest uploads, and write, list and read objects by key.

Spark's writers choose their own file names, and its listing hides empty files and names that start
with '_' or '.', so these tasks access the file system through Arrow, using the session's
object store settings.
"""

import hashlib
import json
import posixpath
import re
import shutil
import uuid
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    lit,
    raise_error,
    split,
    struct,
    when,
)

from reelgauge.session import Batches, get_task_count
from reelgauge.sources.files import Folder, Location, connect

# Sort order for the uploads of a key; the highest is the current version.
PUT_ORDER = ("put_at", "upload_id")

_SCHEMES_WITH_ATOMIC_PUT = {"s3", "s3a", "gs"}
# Content types also go in sidecar files: some stores lack headers, and the rest cannot store null.
_CONTENT_TYPES_FOLDER = "_reelgauge-content-types"
_INTERNAL_FOLDER_PATTERN = re.compile(
    rf"_drafts-[0-9a-f]{{32}}|{_CONTENT_TYPES_FOLDER}"
)
_ENTRY_SCHEMA = pa.schema([("object_key", pa.string()), ("size_bytes", pa.int64())])
_ENTRIES_PER_BATCH = 10_000
_PARALLEL_LISTING_DEPTH = 2


def get_latest_uploads(uploads: DataFrame, suffix: str = "") -> DataFrame:
    """Return the latest upload, by `put_at` then `upload_id`, for each key ending in `suffix`.

    The latest IDs are selected without reading the bodies, so frequently overwritten keys are cheap.
    """
    matching = uploads.filter(col("object_key").endswith(suffix))
    latest_id = F.max(struct(*PUT_ORDER))["upload_id"].alias("upload_id")
    latest_upload_ids = (
        matching.groupBy("object_key").agg(latest_id).select("upload_id")
    )
    return matching.join(latest_upload_ids, "upload_id", "left_semi")


def is_safe_key(key: Column) -> Column:
    """Check that a key is safe from path traversal: no path segment is empty, '.' or '..'."""
    return ~arrays_overlap(split(key, "/"), lit(["", ".", ".."]))


def _content_type_path(root: str, key: str) -> str:
    return f"{root}/{_CONTENT_TYPES_FOLDER}/{hashlib.sha256(key.encode()).hexdigest()}"


def _read_bytes(store: fs.FileSystem, path: str) -> bytes:
    with store.open_input_stream(path, compression=None) as file:
        return file.read()


def _write_object_batches(
    target: Location, source: Location | None, drafts: str | None, batches: Batches
) -> Batches:
    store, root = connect(target)
    source_store, source_root = connect(source) if source else (None, None)

    def write_file(
        final_path: str, content: pa.NativeFile, headers: dict | None = None
    ) -> None:
        write_path = f"{root}/{drafts}/{uuid.uuid4().hex}" if drafts else final_path
        with content, store.open_output_stream(
            write_path, compression=None, metadata=headers
        ) as file:
            shutil.copyfileobj(content, file)
        if drafts:
            store.create_dir(posixpath.dirname(final_path))
            store.move(write_path, final_path)

    for batch in batches:
        for index, key in enumerate(batch["object_key"].to_pylist()):
            if source_store:
                content = source_store.open_input_stream(
                    f"{source_root}/{key}", compression=None
                )
            else:
                content = pa.BufferReader(batch["body"][index].as_buffer())
            content_type = batch["content_type"][index].as_py()
            write_file(
                f"{root}/{key}",
                content,
                {"Content-Type": content_type} if content_type else None,
            )
            if (
                content_type is not None
                or store.get_file_info(_content_type_path(root, key)).is_file
            ):
                write_file(
                    _content_type_path(root, key),
                    pa.BufferReader(json.dumps(content_type).encode()),
                )
        yield pa.record_batch({"written": [batch.num_rows]})


def put_objects(objects: DataFrame, target: str, source_dir: str | None = None) -> int:
    """Write each row to `<target>/<object_key>` and return the number of files written.

    Content comes from the row's `body` or, if `source_dir` is given, from the same key there. An
    optional `content_type` column is stored as metadata. Rows are written without a shuffle, and
    keys must be unique. Each file is written atomically, so task retries are safe. A failed write
    or an unsafe key fails the job.
    """
    spark = objects.sparkSession
    location = Folder(spark, target).location()
    source = Folder(spark, source_dir).location() if source_dir else None
    store, root = connect(location)
    staging_dir = (
        None
        if location[0] in _SCHEMES_WITH_ATOMIC_PUT
        else f"_drafts-{uuid.uuid4().hex}"
    )
    key = col("object_key")
    safe_key = when(is_safe_key(key), key).otherwise(
        raise_error(lit("unsafe object key"))
    )
    content_type = (
        col("content_type") if "content_type" in objects.columns else lit(None)
    )
    df = objects.withColumns(
        {"object_key": safe_key, "content_type": content_type.cast("string")}
    )
    if staging_dir:
        store.create_dir(f"{root}/{staging_dir}")
    try:
        counts = df.mapInArrow(
            partial(_write_object_batches, location, source, staging_dir),
            "written bigint",
        )
        return counts.agg(F.sum("written")).first()[0] or 0
    finally:
        if staging_dir:
            store.delete_dir(f"{root}/{staging_dir}")


def _expand_folders(location: Location, recursive: bool, batches: Batches) -> Batches:
    """Pass file entries through and replace each folder entry (null size) with its contents."""
    store, root = connect(location)
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid()).cast(_ENTRY_SCHEMA)
        for folder in batch.filter(batch["size_bytes"].is_null())[
            "object_key"
        ].to_pylist():
            selector = fs.FileSelector(f"{root}/{folder}".rstrip("/"), True, recursive)
            entries = (
                {
                    "object_key": entry.path.removeprefix(f"{root}/"),
                    "size_bytes": entry.size,
                }
                for entry in store.get_file_info(selector)
                if entry.is_file
                or not (
                    recursive or _INTERNAL_FOLDER_PATTERN.fullmatch(entry.base_name)
                )
            )
            for entry_batch in batched(entries, _ENTRIES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(entry_batch), _ENTRY_SCHEMA)


def list_objects(spark: SparkSession, target: str) -> DataFrame:
    """List `object_key` and `size_bytes` for all files under `target`, in parallel by subfolder."""
    location = Folder(spark, target).location()
    schema = "object_key string, size_bytes bigint"
    entries = spark.sql("SELECT '' AS object_key, bigint(NULL) AS size_bytes")
    for _ in range(_PARALLEL_LISTING_DEPTH):
        entries = entries.mapInArrow(partial(_expand_folders, location, False), schema)
        entries = entries.repartition(get_task_count(spark), "object_key")
    return entries.mapInArrow(partial(_expand_folders, location, True), schema)


def _add_content_types(location: Location, batches: Batches) -> Batches:
    store, root = connect(location)
    for batch in batches:
        files = store.get_file_info(
            [_content_type_path(root, k) for k in batch["object_key"].to_pylist()]
        )
        content_types = [
            json.loads(_read_bytes(store, file.path)) if file.is_file else None
            for file in files
        ]
        yield batch.append_column("content_type", pa.array(content_types, pa.string()))


def with_content_types(objects: DataFrame, target: str) -> DataFrame:
    """Add a `content_type` column with the type stored for each `object_key` under `target`."""
    map_func = partial(
        _add_content_types, Folder(objects.sparkSession, target).location()
    )
    return objects.mapInArrow(
        map_func, f"{objects.schema.toDDL()}, content_type string"
    )


def _read_object_batches(location: Location, batches: Batches) -> Batches:
    store, root = connect(location)
    for key in (key for batch in batches for key in batch["object_key"].to_pylist()):
        yield pa.record_batch(
            {"body": pa.array([_read_bytes(store, f"{root}/{key}")], pa.binary())}
        )


def read_bodies(objects: DataFrame, target: str) -> DataFrame:
    """Read the `body` of each given object under `target`. Keys may contain special characters."""
    map_func = partial(
        _read_object_batches, Folder(objects.sparkSession, target).location()
    )
    return objects.mapInArrow(map_func, "body binary").select(
        col("body").cast("string")
    )
