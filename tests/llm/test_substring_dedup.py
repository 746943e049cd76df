import random
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.llm import queries
from candlewick.llm.recompression import anchors
from candlewick.llm.substring_dedup import remove_repeated_passages
from candlewick.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    in_any_order,
    random_overlapping_documents,
    random_text,
    split_words,
)

RESULT_COLUMNS = ["doc_id", "n_words", "n_removed", "text"]

word_lists = st.lists(st.sampled_from([b"a", b"b", b"long"]), max_size=40)


def brute_force(rows, window):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (passage := " ".join(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, len(words), len(removed), deduplicated_text


@settings(max_examples=300, deadline=None)
@given(word_lists, word_lists.filter(bool), word_lists)
def test_window_anchor_is_independent_of_context(prefix, window, suffix):
    standalone, _ = anchors(Words.of(window), len(window))
    in_context, _ = anchors(Words.of(prefix + window + suffix), len(window))
    assert in_context[len(prefix)] == standalone[0]


def test_unrelated_windows_have_sparse_anchors_without_collisions():
    anchor_ids, occurrences = anchors(
        Words.of([random_text(random.Random(1), 5000).encode()]), 20
    )
    assert len(set(anchor_ids[:-19])) == len(set(occurrences[:-19])) < 5000 / 4


@pytest.mark.parametrize(
    ("window", "group_size", "block_bytes"),
    [(20, 2000, 1 << 20), (20, 3, 2000), (5, 3, 5000)],
)
def test_removes_later_duplicates_regardless_of_partitioning(
    spark, window, group_size, block_bytes
):
    rows = EDGE_CASE_DOCUMENTS + random_overlapping_documents(
        random.Random(window), 120
    )
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), window, group_size, block_bytes
    )
    assert in_any_order(result_df.select(RESULT_COLUMNS).collect()) == in_any_order(
        brute_force(rows, window)
    )


def test_reports_removed_spans_for_long_texts(spark):
    long_text = random_text(random.Random(2), 70_000)
    rows = [(2, f"before {long_text} after"), (1, long_text), (3, "again " * 100_000)]
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), block_bytes=1000
    ).orderBy("doc_id")
    assert result_df.select("removed", "text").collect() == [
        ([], long_text),
        ([(1, 70_001)], "before after"),
        ([(1, 100_000)], "again"),
    ]


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
    assert remove_repeated_passages(
        make_documents_df(spark, [(1, None)])
    ).collect() == [(1, 0, 0, [], "")]


def test_sample_corpus_digests_match_brute_force(spark, sample_dir, sample_documents):
    expected = brute_force(sample_documents, 20)
    digests = [
        (*counts, sha256(text.encode()).hexdigest()) for *counts, text in expected
    ]
    assert sorted(queries.deduplicated_passages(spark, sample_dir).collect()) == digests
