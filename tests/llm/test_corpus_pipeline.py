import os
import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from candlewick.llm import queries
from candlewick.llm.tables import materialize_to_scratch
from candlewick.sources.tables import small_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    in_any_order,
    random_text,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"
)


def write_corpus(spark, corpus_dir, rows, benchmark_items):
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    small_table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean_text, other_text, null_id_text, benchmark_text = (
        random_text(rng, n) for n in (30_000, 90, 70, 20)
    )
    footer = "a footer that two pages share"
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *[(1, f"{clean_text}\n{footer}")] * 2,
        (2, f"{other_text}\n{footer}!"),
        (3, random_text(rng, 90).replace(" ", "### ")),
        (4, f"{clean_text} {footer}"),
        (5, f"{random_text(rng, 90)} {benchmark_text}"),
        (None, null_id_text),
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows, [(1, benchmark_text)])
    docs, ids_by_stage = queries.load(spark, corpus_dir), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_to_scratch(stage(spark, docs, corpus_dir), name)
        assert docs.columns == corpus_pipeline.COLUMNS
        assert docs.filter("n_chars != length(text)").isEmpty()
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs.collect()))
    assert ids_by_stage == [
        [0, 1, 1, 2, 4, 5],
        [0, 1, 1, 2, 4, 5],
        [0, 1, 2, 5],
        [0, 1, 2],
    ]
    digests = corpus_pipeline.tokenize(spark, docs, corpus_dir).select(
        "doc_id", "decoded_sha256"
    )
    texts = {1: f"{clean_text}\n{footer}", 2: other_text, None: null_id_text}
    expected = [
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in texts.items()
    ]
    assert in_any_order(digests.collect()) == in_any_order(expected)


def test_later_stages_handle_unfiltered_edge_cases(spark, tmp_path):
    corpus_dir = write_corpus(
        spark, tmp_path, EDGE_CASE_DOCUMENTS, [(1, "delivered twice")]
    )
    null_columns = dict.fromkeys(["lang", "source"], lit(None).cast("string"))
    docs = queries.load(spark, corpus_dir).withColumns(null_columns)
    counts = [
        stage(spark, docs, corpus_dir).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [0, 9, 6, 7, 9]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
