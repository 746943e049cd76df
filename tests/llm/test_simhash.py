import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from candlewick.llm import queries, simhash
from candlewick.llm.bk_trees import Forest
from candlewick.llm.components import connected_components
from candlewick.sources.tables import small_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    make_documents_df,
    in_any_order,
    random_text,
    split_words,
)


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], ">u8"
    )
    bit_counts = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def group_near_duplicates(values):
    """Map each fingerprint to its near-duplicate group by comparing all pairs."""
    groups = {value: {value} for value in values}
    for a, b in combinations(list(groups), 2):
        if hamming_distance(a, b) <= 3:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return groups


def brute_force(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = group_near_duplicates(value for _, value in fingerprints)
    for doc_id, value in fingerprints:
        ids = (
            i for i, other in fingerprints if i is not None and other in groups[value]
        )
        yield doc_id, value, min(ids, default=None)


def clustered_values(rng, n):
    values = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(n):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        values.append(rng.choice(values) ^ flip_mask)
    return np.unique(np.array(values, np.uint64)).view(np.int64)


def test_bk_tree_radius_search_matches_brute_force():
    values = np.random.default_rng(1).permutation(
        clustered_values(random.Random(1), 400)
    )
    tree_ids = (np.arange(len(values)) >= 100).astype(int)
    batches = Forest.grow(np.bincount(tree_ids), values).search(values, tree_ids, 3)
    actual = sorted(pair for batch in batches for pair in zip(*batch))
    indexed = list(enumerate(values.tolist()))
    pairs_in_radius = [
        (i, j) for i, a in indexed for j, b in indexed if hamming_distance(a, b) <= 3
    ]
    assert actual == [(i, j) for i, j in pairs_in_radius if tree_ids[i] == tree_ids[j]]


@pytest.mark.parametrize(("shard_size", "broadcast_bytes"), [(1000, 1 << 20), (3, 0)])
def test_components_are_independent_of_sharding_and_broadcast(
    spark, shard_size, broadcast_bytes
):
    values = clustered_values(random.Random(2), 300).tolist()
    df = small_table(spark, zip(values), "fingerprint long")
    roots_df = connected_components(
        simhash.find_near_duplicate_edges(df, 3, shard_size, broadcast_bytes)
    )
    expected = [
        (v, min(group))
        for v, group in group_near_duplicates(values).items()
        if v != min(group)
    ]
    assert sorted(roots_df.collect()) == sorted(expected)


def test_handles_edge_cases_and_long_texts(spark):
    long_text = random_text(random.Random(3), 100_000)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (9, long_text),
        (8, f"{long_text} more"),
        (7, "Two words"),
        (6, "two\nWORDS "),
    ]
    rows += [(5, "bits tie in four")]
    expected = list(brute_force(rows))
    groups = simhash.near_duplicate_groups(make_documents_df(spark, rows)).collect()
    assert in_any_order(groups) == in_any_order(expected)
    deduplicated = (
        simhash.keep_one_per_group(make_documents_df(spark, rows))
        .select("doc_id", "root")
        .collect()
    )
    expected_ids = [-5, -2, 5, 6, 8, None, None, 2**62, 2**62]
    assert in_any_order(deduplicated) == in_any_order(
        (doc_id, "theirs") for doc_id in expected_ids
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.keep_one_per_group(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_groups_match_brute_force(spark, sample_dir, sample_documents):
    expected = [
        (i, f"{v % 2**64:016x}", group) for i, v, group in brute_force(sample_documents)
    ]
    assert sorted(queries.near_duplicates(spark, sample_dir).collect()) == sorted(
        expected
    )
