"""Publish uploads and data files to target directories."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    desc,
    explode,
    lit,
    regexp_extract_all,
    when,
)

from reelgauge.operators.ranking import top_n_per_group
from reelgauge.session import get_task_count
from reelgauge.sources.objects import (
    PUT_ORDER,
    get_latest_uploads,
    is_safe_key,
    list_objects,
    put_objects,
)
from reelgauge.sources.text import read_lines, write_lines

log = logging.getLogger(__name__)

# Content types of published data files, by file extension.
CONTENT_TYPES = {".csv": "text/csv", ".txt": "text/plain"}


def publish_uploads(uploads_df: DataFrame, target_dir: str) -> DataFrame:
    """Write the latest upload per key to `target_dir` and return the resulting object listing.

    Uploads with unsafe keys are rejected to prevent path traversal, and their count is logged.
    """
    is_safe = is_safe_key(col("object_key"))
    latest_df = top_n_per_group(
        uploads_df.filter(is_safe), ["object_key"], [*map(desc, PUT_ORDER)], 1
    )
    written_count = put_objects(
        latest_df.select("object_key", "content_type", "body"), target_dir
    )
    log.info("published %d objects to %s", written_count, target_dir)
    if rejected_count := uploads_df.filter(~is_safe).count():
        log.warning(
            "refused %d uploads whose key has an empty, '.' or '..' piece",
            rejected_count,
        )
    return list_objects(uploads_df.sparkSession, target_dir)


def publish_files(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Copy files from `source_dir` to the same keys under `target_dir` and return its listing."""
    key = col("object_key")
    content_type_exprs = [
        when(key.endswith(suffix), content_type)
        for suffix, content_type in CONTENT_TYPES.items()
    ]
    files_df = list_objects(spark, source_dir).withColumn(
        "content_type", coalesce(*content_type_exprs)
    )
    written_count = put_objects(
        files_df.repartition(get_task_count(spark), key), target_dir, source_dir
    )
    log.info("published %d objects to %s", written_count, target_dir)
    return list_objects(spark, target_dir)


def publish_repeated_text(
    uploads_df: DataFrame, target_dir: str, num_copies: int = 50
) -> DataFrame:
    """Overwrite `target_dir` with `num_copies` copies of each latest text upload; return the lines.

    Lines are repartitioned before they are replicated, so a large object does not end up in a
    single task and only one copy is shuffled.
    """
    texts_df = get_latest_uploads(uploads_df, ".txt").filter(col("body") != "")
    line_array = regexp_extract_all("body", lit(r"(?!\z)([^\n]*+)(?:\n|\z)"), 1)
    lines_df = texts_df.select(explode(line_array).alias("line"))
    repartitioned_df = lines_df.repartition(get_task_count(uploads_df.sparkSession))
    write_lines(
        repartitioned_df.select(
            explode(array_repeat("line", num_copies)).alias("line")
        ),
        target_dir,
    )
    return read_lines(uploads_df.sparkSession, target_dir)
