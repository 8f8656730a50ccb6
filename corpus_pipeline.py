"""Turn raw documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUT

`TABLES` contains `documents.parquet` and `labels.parquet`. Each stage is materialised as Parquet
and read back by the next, so losing an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelgauge.llm import mixing, packing, simhash, toxicity
from reelgauge.llm.digest_index import DigestIndex
from reelgauge.llm.queries import TOKENIZER_FILE, TOXICITY_FOLDS
from reelgauge.llm.tables import is_held_out, read_corpus_table
from reelgauge.llm.tokens import read_tokenizer
from reelgauge.session import build_session
from reelgauge.sources.scratch import materialise, release, new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below their language's toxicity threshold."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(
        ~is_held_out(TOXICITY_FOLDS)
    )
    model = toxicity.fit_toxicity(read_corpus_table(spark, sf_dir, "documents"), labels)
    return toxicity.drop_toxic(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the longest."""
    return DigestIndex(spark, new_scratch_path(spark, "digest_index")).new_documents(
        docs, batch=sf_dir
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the first document of each SimHash cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size."""
    return mixing.mix_sources(docs, mixing.source_rates(docs, smoothing=0.5)).select(
        "document.*"
    )


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write packed sequences of 2,048 tokens and return the document pieces they contain."""
    sequences = packing.pack_sequences(
        docs, read_tokenizer(TOKENIZER_FILE), output_dir=output_dir
    )
    return packing.list_pieces(sequences)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents. The sequences are retained if `output_dir` is set."""
    # Fail fast if the tokenizer is missing, even though only the last stage needs it.
    read_tokenizer(TOKENIZER_FILE)
    *upstream_stages, (_, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    to_release = []
    for name, stage in upstream_stages:
        docs = materialise(stage(spark, docs, sf_dir), name)
        release(*to_release)
        to_release = [docs]
    pieces = materialise(last_stage(spark, docs, sf_dir, output_dir), "pieces")
    release(*to_release)
    return pieces


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("tables")
    parser.add_argument("out")
    given = parser.parse_args()
    with build_session("corpus pipeline") as session:
        run(session, given.tables, given.out).show()
