"""Exact deduplication against a persistent index of previously seen texts."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
)

from reelgauge.llm.tables import select_documents, text_hash
from reelgauge.llm.text import WHITE_SPACE, text_or_empty
from reelgauge.operators.joins import join_skewed
from reelgauge.session import get_task_count
from reelgauge.sources.files import Folder
from reelgauge.sources.scratch import materialise

_BUCKET_COUNT_FILE = "_buckets"


class DigestIndex:
    """A Parquet table with one row per distinct text, bucketed and sorted by SHA-256 digest.

    Texts are compared with ASCII whitespace removed, and null is treated as empty. Only the digests
    of a new batch are shuffled: the bucketed join avoids shuffling the index. Later applications
    can reopen the same `path`, but concurrent writers are not supported. `buckets` applies only
    when the index is created, and defaults to the session's shuffle parallelism.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        folder = Folder(spark, path)
        if not folder.holds(_BUCKET_COUNT_FILE):
            folder.add_text(_BUCKET_COUNT_FILE, str(buckets or get_task_count(spark)))
        location = "{}://{}{}".format(*folder.location())
        self._spark = spark
        self._buckets = int(folder.read_text(_BUCKET_COUNT_FILE))
        self._table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._table}
            (digest binary, keep_id bigint, batch string) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self._buckets} BUCKETS
            LOCATION :location""",
            {"location": location},
        )

    def entries(self) -> DataFrame:
        """Return each text's `digest`, the `keep_id` of its retained row, and its `batch`."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index, partitioned to match its buckets."""
        repartitioned = df.repartition(self._buckets, "digest")
        return repartitioned.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, docs: DataFrame, batch: str) -> DataFrame:
        """Index the new texts of a batch and return a deduplication result per row of `docs`.

        A text indexed by an earlier batch keeps its original row. Among rows that share a new text,
        the one with the most code points is marked `kept`. Ties are broken by smallest `doc_id`,
        nulls last, and exactly one of several identical rows is kept. `keep_id` identifies the
        retained row, `group_size` counts the equal texts in this batch, and `text_sha256` is their
        digest.

        Retries are idempotent: adding the same rows under the same `batch` name, for example after
        a crash, inserts any missing entries and returns the same results. If the batch has gained
        rows, its results are recomputed, but the index still references each text's original row.

        Null and blank texts form one group. Texts are never truncated, empty input produces empty
        output, and other columns are ignored.
        """
        normalised_text = regexp_replace(text_or_empty(), f"[{WHITE_SPACE}]+", "")
        digests = docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            text_hash(),
            length(text_or_empty()).alias("length"),
            unhex(sha2(normalised_text, 256)).alias("digest"),
        )
        digests = materialise(digests, "digests")
        sort_key = struct(
            -col("length"), isnull("doc_id"), "doc_id", "text_hash", "row"
        )
        groups = digests.groupBy("digest").agg(
            count("*").alias("group_size"),
            F.min(sort_key)["doc_id"].alias("best_id"),
            F.min(sort_key)["row"].alias("best_row"),
        )
        groups = materialise(groups, "digest-groups")
        self.unseen(groups).select("digest", "best_id", lit(batch)).write.insertInto(
            self._table
        )

        indexed_groups = groups.join(self.entries().hint("merge"), "digest")
        group_sizes = groups.select("digest", col("group_size").alias("count"))
        is_new = col("batch") == batch
        return join_skewed(digests, indexed_groups, "digest", sizes=group_sizes).select(
            "doc_id",
            when(is_new, col("best_id")).otherwise(col("keep_id")).alias("keep_id"),
            "group_size",
            (is_new & (col("row") == col("best_row"))).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
            "text_hash",
        )

    def new_documents(self, docs: DataFrame, batch: str) -> DataFrame:
        """Index a batch with `add` and return the retained rows with all their columns."""
        return select_documents(docs, self.add(docs, batch).filter("kept"))
