import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from candlewick.llm import queries
from candlewick.llm.decontamination import find_contamination
from candlewick.sources.tables import small_table
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    make_documents_df,
    in_any_order,
    random_text,
)

RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def normalize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force(rows, items):
    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, normalize_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, min(len(words), 1))):
            ngram_index[words[start : start + 13]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, normalize_words(text)) for doc_id, text in rows):
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def search(spark, rows, items, **options):
    benchmark = corpus.with_clashing_columns(
        small_table(spark, items, "item_id long, text string")
    )
    return find_contamination(make_documents_df(spark, rows), benchmark, **options)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_finds_all_matches_for_items_of_any_length(spark, broadcast_bytes):
    rng = random.Random(1)
    vocabulary = ["a", "A", "b,", "c", "É", "é", "7", "d-e"]
    items = [
        (n, random_text(rng, n, vocabulary if n > 3 else ())) for n in range(1, 30)
    ]
    items += [
        (40, "la " * 20),
        (41, "la " * 13),
        (29, random_text(rng, 20)),
        (None, random_text(rng, 14)),
    ]
    items += [(50, None), (51, ""), (52, "?!"), items[20]]

    def sample_fragment():
        text = rng.choice(items)[1] or ""
        return rng.choice(
            [text, text[4:], text[:-3].upper(), random_text(rng, 40, vocabulary)]
        )

    rows = EDGE_CASE_DOCUMENTS + [
        (i, "\n".join(sample_fragment() for _ in range(1 + i % 4))) for i in range(250)
    ]
    result = (
        search(spark, rows, items, broadcast_bytes=broadcast_bytes)
        .select(RESULT_COLUMNS)
        .collect()
    )
    assert in_any_order(result) == in_any_order(brute_force(rows, items))


def test_flags_five_percent_overlap_and_fully_scans_long_texts(spark):
    item = random_text(random.Random(2), 13)
    rows = [(n, "word " * n + item) for n in (247, 248, 200_000)]
    result = search(spark, rows, [(1, item)]).orderBy("doc_id")
    assert result.select("hits", "contaminated", "words").collect() == [
        ([(n, n + 13)], n == 247, "theirs") for n, _ in rows
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert search(spark, [], [(1, "a b")]).collect() == []
    assert search(spark, [(1, "a b")], []).select(RESULT_COLUMNS).collect() == [
        (1, 2, 0, [], False)
    ]


def test_sample_corpus_overlap_matches_brute_force(spark, sample_dir, sample_documents):
    items = queries.load(spark, sample_dir, "benchmark").collect()
    expected = []
    for *id_and_counts, item_ids, contaminated in sorted(
        brute_force(sample_documents, items)
    ):
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected.append((*id_and_counts, len(item_ids), digest, contaminated))
    assert sorted(queries.benchmark_overlap(spark, sample_dir).collect()) == expected
