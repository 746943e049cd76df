import random
import re
from collections import Counter
from hashlib import sha256
from itertools import compress

import numpy as np
import pytest

from candlewick.llm import queries
from candlewick.llm.suffix_dedup import remove_repeated_bytes
from candlewick.llm.suffix_sort import multikey_quicksort
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    in_any_order,
    random_overlapping_documents,
    random_text,
)


def brute_force(rows, length):
    def hash_substrings(data):
        return (
            hash(data[start : start + length])
            for start in range(len(data) - length + 1)
        )

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    hash_counts = Counter(
        substring_hash
        for _, data in encoded
        for substring_hash in hash_substrings(data)
    )
    for doc_id, data in encoded:
        keep_mask = bytearray(b"\x01" * len(data))
        for start, substring_hash in enumerate(hash_substrings(data)):
            if hash_counts[substring_hash] > 1:
                keep_mask[start : start + length] = bytes(length)
        spans = [match.span() for match in re.finditer(b"\x00+", keep_mask)]
        yield doc_id, len(data), keep_mask.count(0), spans, bytes(
            compress(data, keep_mask)
        )


def assert_matches_brute_force(spark, rows, length, **partition_options):
    result = remove_repeated_bytes(
        make_documents_df(spark, rows), length, **partition_options
    ).collect()
    actual = [(*row[:3], list(map(tuple, row.removed)), row.kept) for row in result]
    assert in_any_order(actual) == in_any_order(brute_force(rows, length))


@pytest.mark.parametrize("length", [1, 7, 40, 95])
def test_quicksort_sorts_each_partition_and_flags_ties(length):
    data = bytes(random.Random(length).choices(b"\x00\x01\xff", [60, 1, 1], k=1500))
    order, ties = multikey_quicksort(
        data, np.arange(1400), length, np.array([400, 1, 999])
    )
    keys = [
        ((start >= 400) + (start > 400), data[start : start + length])
        for start in order.tolist()
    ]
    assert sorted(order) == list(range(1400)) and keys == sorted(keys)
    assert ties.tolist() == [False, *(a == b for a, b in zip(keys, keys[1:]))]


@pytest.mark.parametrize(
    ("length", "bucket_runs", "block_bytes"),
    [(200, 10**6, 1 << 20), (200, 20, 1500), (16, 60, 3000)],
)
def test_removes_all_occurrences_regardless_of_partitioning(
    spark, length, bucket_runs, block_bytes
):
    rows = EDGE_CASE_DOCUMENTS + random_overlapping_documents(
        random.Random(length), 100
    )
    assert_matches_brute_force(
        spark, rows, length, bucket_runs=bucket_runs, block_bytes=block_bytes
    )


def test_detects_duplicates_across_partition_boundaries(spark):
    passage = "".join(random.Random(1).choices("abcdef", k=200))
    rows = [
        (1, f"x{passage}x"),
        (2, f"y{passage}y"),
        (3, passage),
        (4, passage[:199] + "z"),
    ]
    assert_matches_brute_force(spark, rows, 200, bucket_runs=1, block_bytes=1)


def test_handles_long_texts(spark):
    long_text = random_text(random.Random(2), 40_000)
    assert_matches_brute_force(
        spark, [(1, f"<{long_text}>"), (2, long_text[999:]), (3, "z" * 150_000)], 200
    )


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeated_bytes(make_documents_df(spark, [])).collect() == []
    assert remove_repeated_bytes(make_documents_df(spark, [(1, None)])).collect() == [
        (1, 0, 0, [], b"")
    ]


def test_sample_corpus_digests_match_brute_force(spark, sample_dir, sample_documents):
    expected = sorted(brute_force(sample_documents, 200))
    digests = [
        (*counts, len(spans), sha256(data).hexdigest())
        for *counts, spans, data in expected
    ]
    assert sorted(queries.deduplicated_bytes(spark, sample_dir).collect()) == digests
