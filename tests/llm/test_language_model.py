import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from candlewick.llm import queries
from candlewick.llm.hmm import Hmm
from candlewick.llm.language_model import HmmSettings, score_documents, split_tokens
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    make_documents_df,
    in_any_order,
    random_text,
    split_words,
)

SMALL_HMM = HmmSettings(n_states=3, common_words=2, iterations=2, segment_tokens=50)
SEQUENCES = [[1], [0, 3, 3, 2], [2, 1], [3, 0, 1, 1, 2]]


def assert_base_columns(result, rows, is_held_out):
    tokenized_docs = [(i, [*split_words(ascii_lower(text)), None]) for i, text in rows]
    counts = Counter(
        token for i, tokens in tokenized_docs if not is_held_out(i) for token in tokens
    )
    total = counts.total()
    expected = [
        (
            i,
            is_held_out(i),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        + (
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for i, tokens in tokenized_docs
    ]
    actual, expected = in_any_order(row[:6] for row in result), in_any_order(expected)
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx([row[5] for row in expected])


def enumerate_state_paths(hmm, sequence):
    """Yield every state path with its joint probability."""
    for path in product(range(len(hmm.start)), repeat=len(sequence)):
        transition_prob = hmm.transition[path[:-1], path[1:]].prod()
        yield path, hmm.start[path[0]] * transition_prob * hmm.emission[
            path, sequence
        ].prod()


def test_forward_backward_matches_sum_over_all_state_paths():
    hmm = Hmm.from_counts(np.random.default_rng(1).random((3, 8)) * 50, np.ones(4))
    symbols = np.concatenate(SEQUENCES)
    lengths = np.array(list(map(len, SEQUENCES)))
    likelihoods = [
        sum(p for _, p in enumerate_state_paths(hmm, sequence))
        for sequence in SEQUENCES
    ]
    assert hmm.log10_likelihoods(symbols, lengths) == pytest.approx(
        np.log10(likelihoods)
    )
    counts = np.zeros((3, 8))
    for sequence, likelihood in zip(SEQUENCES, likelihoods):
        for path, probability in enumerate_state_paths(hmm, sequence):
            event_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(counts, (path * 2, event_indices), probability / likelihood)
    assert hmm.expected_counts(symbols, lengths) == pytest.approx(counts)


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_splitting_and_lowercasing_follow_ascii_rules_for_all_bytes(kind):
    texts = [
        b"".join(parts)
        for byte, size in product(range(256), range(5))
        for parts in product([bytes([byte]), b"Q", b" "], repeat=size)
    ]
    expected = [[*text.lower().split(), b""] for text in texts]
    assert split_tokens(pa.array(texts, kind)[3:]).to_pylist() == expected[3:]


def test_handles_edge_cases_and_long_texts(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (7, random_text(random.Random(1), 60_000, ["A", "a", "b"])),
        (8, "new a"),
    ]
    result = score_documents(
        make_documents_df(spark, rows), col("doc_id") == 8, SMALL_HMM
    ).collect()
    assert_base_columns(result, rows, lambda doc_id: doc_id == 8)
    assert all(-math.inf < row.score < 0 for row in result)


def test_text_probabilities_sum_to_one(spark):
    training_rows = (
        [(-1, "")] * 3000 + [(-1, "a")] * 40 + [(-1, "b")] * 2 + [(-1, "c")] * 3
    )
    texts = [
        " ".join(words)
        for n in range(6)
        for words in product(["a", "b", "c", "?"], repeat=n)
    ]
    docs = make_documents_df(spark, training_rows + list(enumerate(texts)))
    scored = (
        score_documents(docs, col("doc_id") >= 0, SMALL_HMM)
        .filter("held_out")
        .collect()
    )
    assert 0.9999 < sum(10**row.score for row in scored) <= 1


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_documents(
        make_documents_df(spark, [(1, "a b")]), lit(True), SMALL_HMM
    ).collect()
    assert row[:7] == pytest.approx((1, True, 3, 0, 0, 0, 0))
    assert (
        score_documents(make_documents_df(spark, []), lit(False), SMALL_HMM).collect()
        == []
    )


def test_hmm_outperforms_unigram_baseline_on_held_out_texts(
    spark, sample_dir, sample_documents
):
    result = queries.language_model_scores(spark, sample_dir).collect()
    assert_base_columns(
        result, sample_documents, lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    )
    held_out = [row for row in result if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain > 0.1 * sum(row.n_tokens for row in held_out)
