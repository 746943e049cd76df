"""All credentials in this file are synthetic test data."""

import random
import re
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.llm import queries
from candlewick.llm.secret_scan import FORMAT_RULES, GENERIC_RULES, find_secrets
from candlewick.llm.trigram_index import (
    MATCH_ALL,
    TrigramIndex,
    build_trigram_query,
    get_query_trigrams,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, in_any_order

KEY_PATTERN = "(password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = KEY_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
GENERIC = {
    "assign": (f"(?ai){ASSIGNMENT_PATTERN}", 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}

EXAMPLE_SECRETS = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n",
    "github_token": "ghp_" + "x" * 36,
    "slack_token": "xoxb-" + "x" * 10,
    "google_key": "AIza" + "x" * 35,
    "stripe_key": "sk_live_" + "x" * 16,
    "web_token": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "bearer": "Authorization: Bearer " + "x" * 20,
    "url_password": "://someone:made-up@",
}

patterns = st.recursive(
    st.sampled_from(
        ["a", "B", "ab", "cab", "é", "[ab]", "[^a]", ".", r"\b", "(?=a)", "(?!ab)"]
    ),
    lambda subpattern: st.one_of(
        st.lists(subpattern, min_size=2, max_size=4).map("".join),
        st.builds("({}|{})".format, subpattern, subpattern),
        st.builds(
            "(?:{}){}".format,
            subpattern,
            st.sampled_from(["?", "*", "+", "{2}", "{4}", "{1,3}"]),
        ),
        st.builds("(?i:{})".format, subpattern),
    ),
    max_leaves=7,
)


def brute_force_scan(text):
    findings = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in GENERIC.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda span: span[1])


def candidates(pattern, texts):
    query = build_trigram_query(pattern)
    return (
        TrigramIndex(list(map(str.encode, texts)), get_query_trigrams(query))
        .candidates(query)
        .tolist()
    )


@settings(max_examples=300, deadline=None)
@given(patterns)
def test_trigram_index_has_no_false_negatives(pattern):
    rng = random.Random(1)
    compiled = re.compile(pattern, re.ASCII)
    texts = [
        "".join(rng.choices(["a", "b", "B", "cab", "é", " "], k=6)) for _ in range(300)
    ]
    matching_indices = {i for i, text in enumerate(texts) if compiled.search(text)}
    assert matching_indices <= set(candidates(compiled, texts))


def test_candidates_are_filtered_by_required_trigrams():
    assign, access, hexadecimal = (rule.compiled for rule in GENERIC_RULES)
    texts = ["plain words", "my APIKEY", "a pass and a word", "Slovakian", "a token"]
    assert candidates(assign, texts) == [1, 4]
    assert candidates(access, texts) == [3]
    assert build_trigram_query(hexadecimal) == MATCH_ALL
    assert all(build_trigram_query(rule.compiled) != MATCH_ALL for rule in FORMAT_RULES)


def test_handles_edge_cases_borderline_matches_and_long_texts(spark):
    texts = [
        "😀 é PassWord = '0123456789abcdef' token:short",
        "token=secret='xxxxxxxxxxxxxxxx' ſecret=xxxxxxxxxxxxxx toKen=xxxxxxxxxxxxxx",
        f"AKIA{'X' * 13} AKIA{'1' * 16} {'a' * 15} {'a' * 16}",
        "word " * 400_000 + "api_key=" + "f" * 50_000,
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(texts)]
    actual = [
        (i, list(map(tuple, spans)))
        for i, spans in find_secrets(make_documents_df(spark, rows)).collect()
    ]
    assert in_any_order(actual) == in_any_order(
        (i, brute_force_scan(text)) for i, text in rows
    )
    assert find_secrets(make_documents_df(spark, [])).collect() == []


def test_detects_known_secret_formats(spark):
    rows = enumerate(f"é {example}" for example in EXAMPLE_SECRETS.values())
    actual = [
        row.findings
        for row in sorted(find_secrets(make_documents_df(spark, rows)).collect())
    ]
    assert actual == [
        [(kind, 2, 2 + len(example))] for kind, example in EXAMPLE_SECRETS.items()
    ]


def test_sample_corpus_findings_match_brute_force(spark, sample_dir, sample_documents):
    expected = []
    for doc_id, text in sorted(sample_documents):
        serialized = ",".join(
            "{}:{}:{}".format(*span) for span in brute_force_scan(text)
        )
        counts = [serialized.count(kind) for kind in GENERIC]
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized)
        )
    assert sorted(queries.secret_findings(spark, sample_dir).collect()) == expected
