"""Input table schemas and readers, and plain Parquet writers.

A table is stored at `<data_dir>/<name>.parquet`, as either one file or a folder of files.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from reelgauge.sources.files import resolve_save_mode

MOVIE_COLUMNS = (
    "movie_id",
    "title",
    "original_title",
    "year",
    "rating_score",
    "rating_count",
    "genres",
    "countries",
    "directors",
    "collect_count",
    "summary",
)

SCHEMAS = {
    "movies_raw": ", ".join(f"{name} string" for name in MOVIE_COLUMNS),
    "object_uploads": (
        "upload_id bigint, object_key string, put_at timestamp_ntz, content_type string, "
        "body string"
    ),
    "corpus_lines": "file_name string, line_no bigint, line string",
    "node_cpu_samples": "instance string, cpu string, mode string, ts timestamp_ntz, value double",
    "pod_memory_samples": (
        "namespace string, pod string, container string, instance string, cgroup string, "
        "ts timestamp_ntz, value double"
    ),
    "load_runs": (
        "run_id bigint, target_url string, started_at timestamp_ntz, concurrency int, "
        "duration_s int"
    ),
    "api_requests": (
        "request_id bigint, ts timestamp_ntz, logged_at timestamp_ntz, run_id bigint, worker int, "
        "client_addr string, http_method string, url_path string, status int, latency_ms int, "
        "served_by string"
    ),
    "perf_log_lines": "line_id bigint, job_id bigint, suite string, ts timestamp_ntz, line string",
    "digit_images": "image_id bigint, data_split string, label int, pixels array<smallint>",
    "train_runs": (
        "train_run_id bigint, experiment string, world_size int, epochs int, batch_size int, "
        "lr double, train_rows bigint, started_at timestamp_ntz, finished_at timestamp_ntz"
    ),
    "train_steps": (
        "train_run_id bigint, worker_rank int, epoch int, step int, ts timestamp_ntz, loss double"
    ),
    "class_scores": "train_run_id bigint, image_id bigint, scores array<float>",
}

# Maximum input size per micro-batch, so that a backlog is processed in bounded batches.
MICRO_BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. No file is opened until an action runs."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def build_file_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    """Build a file stream reader that includes files over a week old, which Spark would skip."""
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    # A file stream rejects a single file's path but accepts a glob that matches it. It also
    # accepts a glob that matches nothing, so use the batch reader to check that the table exists.
    read_table(spark, data_dir, name)
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        build_file_stream_reader(spark, batch_bytes)
        .schema(SCHEMAS[name])
        .parquet(pattern)
    )


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write rows as Parquet to `path`, overwriting any existing table, and read them back."""
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(
        path, resolve_save_mode(rows.sparkSession, path), partitionBy=partition_by
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_column: str
) -> DataFrame:
    """Overwrite only the partitions present in `rows`, and read the whole table back."""
    writer = rows.hint("rebalance", partition_column).write.partitionBy(
        partition_column
    )
    writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, resolve_save_mode(rows.sparkSession, path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation that the optimiser can inspect."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
