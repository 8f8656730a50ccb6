"""Read and write folders of UTF-8 text files as DataFrames with a single `line` column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from reelgauge.sources.files import resolve_save_mode
from reelgauge.sources.tables import MICRO_BATCH_BYTES, build_file_stream_reader

BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a text file or folder; large files are split across tasks."""
    return spark.read.text(path).toDF("line")


def stream_lines(
    spark: SparkSession, path: str, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Stream lines from the existing and newly arriving files in a folder."""
    return build_file_stream_reader(spark, batch_bytes).text(path).toDF("line")


def write_lines(lines: DataFrame, path: str) -> None:
    """Overwrite the folder at `path` with text files of LF-terminated lines."""
    # Readers strip a byte order mark at the start of a file, so prepend an empty line to keep it.
    line = col("line")
    escaped = when(line.startswith(BYTE_ORDER_MARK), concat(lit("\n"), line)).otherwise(
        line
    )
    lines.select(escaped).write.mode(resolve_save_mode(lines.sparkSession, path)).text(
        path
    )
