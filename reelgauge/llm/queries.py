"""Queries that run each corpus operator on the tables in a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelgauge.llm import (
    language_model,
    licenses,
    mixing,
    packing,
    passages,
    quality,
    simhash,
    toxicity,
    urls,
)
from reelgauge.llm.digest_index import DigestIndex
from reelgauge.llm.tables import is_held_out, read_corpus_table
from reelgauge.llm.tokens import read_tokenizer
from reelgauge.sources.scratch import resolve_output_path

TOKENIZER_FILE = "byte_bpe_50k.json"
URL_LIST = {
    "com/": urls.ALLOW,
    "example.com/en/": urls.BLOCK,
    "www.example.com/en/": urls.ALLOW,
    "net/es/": urls.BLOCK,
    "net/fr/": urls.BLOCK,
}
TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return licenses.scan_licenses(_read_documents(spark, data_dir))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove low-quality lines from each document and flag whether enough remains to keep it."""
    return quality.clean_by_lines(_read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL list, falling back to rules mined from its labels."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return urls.filter_urls(
        pages, URL_LIST, urls.mine_rules(urls.label_by_list(pages, URL_LIST))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout set's labels."""
    docs = _read_documents(spark, data_dir)
    held_out = is_held_out(TOXICITY_FOLDS)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(_read_documents(spark, data_dir)).drop(
        "text_hash"
    )


def hidden_markov_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a language model trained on 90% of the corpus."""
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    return language_model.score_documents(_read_documents(spark, data_dir), held_out)


def exact_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the documents in `data_dir` to the digest index and report which copy of each is kept."""
    index = DigestIndex(spark, resolve_output_path(spark, output_dir, "digest_index"))
    return index.add(_read_documents(spark, data_dir), batch=data_dir).drop("text_hash")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    docs = _read_documents(spark, data_dir)
    mixed = mixing.mix_sources(docs, mixing.source_rates(docs))
    return mixed.select("document.*", "*").drop("document")


def packed_pieces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the location of each piece."""
    docs = _read_documents(spark, data_dir)
    tokenizer = read_tokenizer(TOKENIZER_FILE)
    return packing.list_pieces(
        packing.pack_sequences(docs, tokenizer, output_dir=output_dir)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that duplicate an earlier passage."""
    docs = _read_documents(spark, data_dir)
    return passages.remove_passages(docs, passages.find_passages(docs))
