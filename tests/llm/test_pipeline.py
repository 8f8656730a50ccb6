"""End-to-end pipeline tests on a synthetic corpus with injected toxic and duplicate documents."""

from random import Random

import pytest

import corpus_pipeline
from reelgauge.llm.__main__ import build_parser
from reelgauge.llm.tables import SCHEMAS, read_corpus_table
from reelgauge.registry import run_query
from reelgauge.sources.scratch import materialise
from reelgauge.sources.tables import create_local_df
from tests.llm.support import corpus, words
from tests.support import collect_sorted_rows

CLEAN, TOXIC = range(100), range(100, 130)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    rng = Random(1)
    vocabulary = words(1, 200)
    data_dir = tmp_path_factory.mktemp("planted")
    texts = [" ".join(rng.choices(vocabulary, k=80)) for _ in (*CLEAN, *TOXIC)]
    texts[TOXIC.start :] = [f"{text} grumble" for text in texts[TOXIC.start :]]
    texts += [texts[0], texts[1].replace(" ", ""), texts[2].replace("a", "A")]
    rows = [
        (n, text, "en", "web" if n % 5 else "books", len(text))
        for n, text in enumerate(texts)
    ]
    corpus(spark, rows).coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, 1, int(doc_id in TOXIC)) for doc_id in range(125)]
    create_local_df(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_each_stage_and_is_unaffected_by_task_retries(
    spark, planted_dir, tmp_path, kill_first_attempts
):
    docs_df, ids_by_stage = read_corpus_table(spark, planted_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialise(stage(spark, docs_df, planted_dir), name)
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df.select("doc_id"))]
        )
    *filtered_ids, mixed_ids = ids_by_stage
    assert filtered_ids == [[*CLEAN, 130, 131, 132], [*CLEAN, 132], list(CLEAN)]
    assert set(mixed_ids) < set(CLEAN) and len(set(mixed_ids)) < len(mixed_ids)

    kill_first_attempts()
    pieces_pdf = corpus_pipeline.run(spark, planted_dir, str(tmp_path)).toPandas()
    assert sorted(pieces_pdf[pieces_pdf.start == 0].doc_id) == mixed_ids
    sequences_pdf = spark.read.parquet(f"{tmp_path}/sequences").toPandas()
    assert (
        sequences_pdf.n_tokens.sum()
        == pieces_pdf[pieces_pdf.start == 0].doc_tokens.sum()
    )


def test_missing_tokenizer_raises_before_reading_tables(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        corpus_pipeline.run(spark, str(tmp_path))


def test_cli_writes_results_and_digest_index(spark, planted_dir, tmp_path):
    args = build_parser().parse_args(["exact_duplicates", planted_dir, str(tmp_path)])
    result_df = run_query(spark, args.query, args.data_dir, args.output_dir)
    assert collect_sorted_rows(
        result_df.where("not kept").select("doc_id", "keep_id")
    ) == [(130, 0), (131, 1)]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "digest_index",
        "results",
    ]
