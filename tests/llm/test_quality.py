import random
from collections import Counter

import pytest

from candlewick.llm import queries
from candlewick.llm.quality import evaluate_quality, filter_by_quality
from candlewick.sources.tables import small_table
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    in_any_order,
    random_text,
    split_words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def compute_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_handles_edge_cases_threshold_boundaries_and_long_texts(spark):
    rng = random.Random(1)
    repeated_phrase = random_text(rng, 15)
    texts = [
        random_text(rng, 49),
        random_text(rng, 50),
        random_text(rng, 150_000),
        "a\n \n \na\na \n<#> a a a",
    ]
    texts += [
        f"{repeated_phrase} {random_text(rng, n_between)} {repeated_phrase}"
        for n_between in (29, 30)
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(texts),
        (None, texts[1]),
        (1, texts[1]),
        (1, "junk"),
    ]
    result = evaluate_quality(make_documents_df(spark, rows))
    assert in_any_order(result.select(BASE_COLUMNS).collect()) == in_any_order(
        compute_quality_metrics(*r) for r in rows
    )
    outliers = result.filter("NOT base_failed AND NOT kept")
    assert outliers.select("doc_id", "failed_signals").collect() == [
        (5, ["repeated_words"])
    ]
    accepted_rows = (
        filter_by_quality(make_documents_df(spark, rows))
        .select("doc_id", "kept")
        .collect()
    )
    assert in_any_order(accepted_rows) == in_any_order(
        (i, "theirs") for i in (1, 1, 2, None)
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_applies_thresholds_per_language_and_source(spark, broadcast_bytes):
    rng = random.Random(2)

    def make_code_like_text():
        return random_text(rng, 80).replace(" ", "$ ")

    rows = [(0, random_text(rng, 80), "en", "news") for _ in range(150)]
    for lang, source, n in (
        ("en", None, 40),
        ("sh", "scripts", 40),
        ("en", "news", 60),
    ):
        rows += [(0, make_code_like_text(), lang, source) for _ in range(n)]
    group_keys = [
        ("en", "news"),
        ("en", None),
        ("sh", "tiny"),
        ("en", "tiny"),
        (None, "en"),
    ]
    rows += [
        (doc_id, make_code_like_text(), *key)
        for doc_id, key in enumerate(group_keys, 1)
    ]
    docs = small_table(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    result = evaluate_quality(
        corpus.with_clashing_columns(docs), broadcast_bytes=broadcast_bytes
    )
    actual = (
        result.filter("doc_id > 0")
        .orderBy("doc_id")
        .select("kept", "failed_signals")
        .collect()
    )
    rejected = (False, ["symbols"])
    accepted = (True, [])
    assert actual == [rejected, accepted, accepted, rejected, rejected]


def test_quality_results_match_held_out_labels(spark, sample_dir, sample_documents):
    results_by_id = {
        row.doc_id: row for row in queries.quality_results(spark, sample_dir).collect()
    }
    assert [results_by_id[row[0]][:7] for row in sample_documents] == [
        compute_quality_metrics(*row) for row in sample_documents
    ]
    labels = queries.load(spark, sample_dir, "labels").collect()
    eligible_labels = [
        label for label in labels if not results_by_id[label.doc_id].base_failed
    ]
    assert {label.quality for label in eligible_labels} == {0, 1}
    assert all(
        results_by_id[label.doc_id].kept == label.quality for label in eligible_labels
    )
