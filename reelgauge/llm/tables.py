"""Corpus table schemas and helpers for reading tables and identifying rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from reelgauge.llm.text import text_or_empty
from reelgauge.operators.ranking import top_n_per_group

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Flag rows excluded from training: one in `num_folds` ids by CRC-32, plus all null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(True))


def text_hash() -> Column:
    """Return the `text_hash` column, which distinguishes rows with a duplicate or null `doc_id`."""
    return xxhash64(text_or_empty()).alias("text_hash")


def document_key(hash_col: Column | str = "text_hash") -> Column:
    """Build a null-safe composite join key from `doc_id` and the text hash.

    The type is fixed because mismatched key types would make a join cast and reshuffle its inputs.
    """
    return struct("doc_id", hash_col).cast(KEY_TYPE).alias("document")


def select_documents(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return one full row of `docs` for each (`doc_id`, `text_hash`) in `selected_df`.

    Ties between rows with the same key are broken by the remaining columns, cast to string.
    """
    rows = docs.select(document_key(text_hash()), struct("*").alias("row"))
    sort_key = col("row").dropFields("text").cast("string")
    keys = selected_df.select(document_key()).distinct()
    # Avoid a semi-join: Spark would push it below the ranking and shuffle the texts for both steps.
    return (
        top_n_per_group(rows, ["document"], [sort_key], 1)
        .join(keys, "document")
        .select("row.*")
    )
