import os
import random
import struct
from hashlib import sha256
from itertools import product

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.llm import bpe_codec, byte_bpe, queries
from candlewick.llm.bpe_split import split_words
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    in_any_order,
    random_text,
)

# The original GPT-2 pre-tokenization pattern.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return queries.load_tokenizer()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return library_encoder(tokenizer)


def library_encoder(tokenizer):
    ranks = dict(tokenizer.ranks)
    encoding = tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text):
        ids = encoding.encode_ordinary(text or "")
        return struct.pack(f"<{len(ids)}I", *ids)

    return encode


def test_edge_cases_match_tiktoken_and_round_trip(spark, tokenizer, expected_ids):
    rng = random.Random(1)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "It's <|endoftext|>  we'll\n\n 12345 'S"),
        (2, "a" * 300_001),
    ]
    rows += [
        (3, random_text(rng, 150_000, ["so", "long", "étude"])),
        (4, "-" * 999 + " " * 999),
    ]
    rows += [(5, random_text(rng, 8000).replace(" ", ""))]
    encoded = byte_bpe.encode(make_documents_df(spark, rows), tokenizer)
    expected = [
        (i, len(expected_ids(text)) // 4, expected_ids(text)) for i, text in rows
    ]
    assert in_any_order(encoded.collect()) == in_any_order(expected)
    decoded = byte_bpe.decode(encoded, tokenizer).collect()
    assert in_any_order(decoded) == in_any_order(
        (i, (text or "").encode()) for i, text in rows
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert byte_bpe.round_trip(make_documents_df(spark, []), tokenizer).collect() == []


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(st.characters(codec="utf-8") | st.sampled_from(" '\n s漢😀"))))
def test_encoding_matches_tiktoken_for_arbitrary_text(tokenizer, expected_ids, texts):
    assert tokenizer.codec.encode(texts) == list(map(expected_ids, texts))


@pytest.mark.parametrize("members", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(members):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "class", pat_str=members, mergeable_ranks=ranks, special_tokens={}
    )
    expected = set(encoding.decode(encoding.encode_ordinary(text)))
    assert not expected ^ set(split_words(regex.compile(members), text))


def test_encoding_matches_tiktoken_for_recent_unicode_characters(
    tokenizer, expected_ids
):
    texts = [
        f"a{char}'s {char}'ll 1{char}2 \uffff{char}"
        for char in "\u0558\U00011de0\U000323b0"
    ]
    encoded = tokenizer.codec.encode(texts)
    assert encoded == list(map(expected_ids, texts))
    assert tokenizer.codec.decode(encoded) == list(map(str.encode, texts))


@pytest.mark.parametrize("seed", range(3))
def test_long_words_match_tiktoken_with_random_merge_ranks(seed, monkeypatch):
    monkeypatch.setattr(bpe_codec, "_SEAM_TOKENS", 1)
    monkeypatch.setattr(bpe_codec, "_REMEMBERED_TOKENS", 100)
    rng = random.Random(seed)
    merges = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(merges, 45)
    random_tokenizer = byte_bpe.Tokenizer(
        {token: rank for rank, token in enumerate(tokens)}
    )
    for _ in range(2):
        texts = ["".join(rng.choices("ab", k=size)) for size in (3, 4, 5, 64, 65, 700)]
        assert random_tokenizer.codec.encode(texts) == list(
            map(library_encoder(random_tokenizer), texts)
        )


def test_rejects_unknown_ids_and_incomplete_vocabularies(tokenizer):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        tokenizer.codec.decode([struct.pack("<I", 60_000)])
    with pytest.raises(ValueError, match="256"):
        byte_bpe.Tokenizer({b"a": 0})


def test_sample_corpus_digests_match_reference(
    spark, sample_dir, sample_documents, expected_ids
):
    expected = [
        (
            doc_id,
            len(ids := expected_ids(text)) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in sample_documents
    ]
    assert sorted(queries.bpe_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )
