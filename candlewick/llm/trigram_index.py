"""An inverted trigram index, and translation of regular expressions to Boolean trigram queries.

Based on Cox's "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three UTF-8
bytes with A-Z lowercased. Queries may produce false positives but never false negatives.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np

from candlewick.llm.arrays import byte_ngram_view, lengths_to_offsets

_MAX_EXACT_STRINGS = 64
_MAX_UNROLLED = 3
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPCODES = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


@dataclass(frozen=True)
class AllOf:
    """An AND query: matches texts that satisfy every term, or all texts if there are no terms."""

    terms: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """An OR query: matches texts that satisfy at least one term."""

    terms: frozenset["Query"]


Query = bytes | AllOf | AnyOf
# The result of analyzing a subpattern: the set of all strings it can match, or else a query.
PatternInfo = set[bytes] | Query

MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: re.Pattern[str]) -> Query:
    """Build a query that every matching text satisfies; `MATCH_ALL` if no trigram is required."""
    if not pattern.flags & re.ASCII:
        return MATCH_ALL  # the index only folds ASCII case, not Unicode case
    return _as_query(_analyze_sequence(syntax.parse(pattern.pattern, pattern.flags)))


def get_query_trigrams(query: Query) -> set[bytes]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, bytes)
        else set().union(*map(get_query_trigrams, query.terms))
    )


class TrigramIndex:
    """An inverted index from each requested trigram to a sorted posting list of text indices."""

    def __init__(self, texts: Sequence[bytes], trigrams: Iterable[bytes]):
        self._everything = np.arange(len(texts))
        self._postings = dict.fromkeys(trigrams, self._everything[:0])
        data = b"".join([*texts, bytes(3)]).lower()
        trigram_by_code = {
            int.from_bytes(trigram, "little"): trigram for trigram in self._postings
        }

        is_prefix = np.zeros(1 << 16, bool)
        is_prefix[[code & 0xFFFF for code in trigram_by_code]] = True
        positions = np.flatnonzero(is_prefix[byte_ngram_view(data, "<u2")[:-2]])
        candidate_codes = (
            byte_ngram_view(data, "<u4")[positions].astype(np.int64) & 0xFFFFFF
        )
        is_match = np.isin(candidate_codes, list(trigram_by_code))
        offsets = lengths_to_offsets(list(map(len, texts)))
        text_indices = np.searchsorted(offsets, positions[is_match], side="right") - 1

        entries = np.unique(candidate_codes[is_match] << 32 | text_indices)
        unique_codes, posting_starts = np.unique(entries >> 32, return_index=True)
        for code, posting_list in zip(
            unique_codes.tolist(), np.split(entries & 0xFFFFFFFF, posting_starts[1:])
        ):
            self._postings[trigram_by_code[code]] = posting_list

    def candidates(self, query: Query) -> np.ndarray:
        """Return the indices of the texts that satisfy a query."""
        if isinstance(query, bytes):
            return self._postings[query]
        if isinstance(query, AnyOf):
            return reduce(np.union1d, map(self.candidates, query.terms))
        remaining = self._everything
        for term in query.terms:
            if len(remaining):
                remaining = np.intersect1d(
                    remaining, self.candidates(term), assume_unique=True
                )
        return remaining


def _all_of(terms: Iterable[Query]) -> Query:
    required = frozenset(terms) - {MATCH_ALL}
    return next(iter(required)) if len(required) == 1 else AllOf(required)


def _any_of(terms: Iterable[Query]) -> Query:
    alternatives = frozenset(terms)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return next(iter(alternatives)) if len(alternatives) == 1 else AnyOf(alternatives)


def _as_query(known: PatternInfo) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> PatternInfo:
    """Expand a concatenation into exact strings while the set is small, then AND the segments."""
    required, exact_strings = [], {b""}
    for info in (info for node in nodes for info in _analyze_node(*node)):
        if (
            isinstance(info, set)
            and len(exact_strings) * len(info) <= _MAX_EXACT_STRINGS
        ):
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in info
            }
        elif isinstance(info, set):
            required, exact_strings = [*required, _as_query(exact_strings)], info
        else:
            required, exact_strings = [*required, _as_query(exact_strings), info], {b""}
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _analyze_node(opcode: object, argument: object) -> Iterator[PatternInfo]:
    """Yield a `PatternInfo` for each consecutive part of a parsed regex node."""
    if opcode is syntax.LITERAL:
        yield _expand_character_class([(opcode, argument)])
    elif opcode is syntax.IN:
        yield _expand_character_class(argument)
    elif opcode is syntax.SUBPATTERN and not argument[1] & re.UNICODE:
        yield _analyze_sequence(argument[3])
    elif opcode is syntax.BRANCH:
        branches = [_analyze_sequence(branch) for branch in argument[1]]
        is_exact = all(isinstance(branch, set) for branch in branches)
        yield set().union(*branches) if is_exact else _any_of(map(_as_query, branches))
    elif opcode in _REPEAT_OPCODES:
        min_repeats = argument[0]
        max_repeats = argument[1]
        body = _analyze_sequence(argument[2])
        if (min_repeats, max_repeats) == (0, 1) and isinstance(body, set):
            yield body | {b""}
            return
        yield from [body] * min(min_repeats, _MAX_UNROLLED)
        if max_repeats > min(min_repeats, _MAX_UNROLLED):
            yield MATCH_ALL
    elif opcode not in _ZERO_WIDTH_OPCODES:
        yield MATCH_ALL


def _expand_character_class(members: Iterable[tuple]) -> PatternInfo:
    code_points: list[int] = []
    for opcode, argument in members:
        if opcode is syntax.LITERAL:
            code_points.append(argument)
        elif opcode is syntax.RANGE and argument[1] - argument[0] < _MAX_EXACT_STRINGS:
            code_points.extend(range(argument[0], argument[1] + 1))
        else:
            return MATCH_ALL
    return {
        chr(code_point).encode(errors="surrogatepass").lower()
        for code_point in code_points
    }
