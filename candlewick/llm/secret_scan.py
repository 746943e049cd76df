"""Scan a corpus for credentials, using a trigram index to prefilter regex matching.

The index is partitioned by document, as in a search engine: each task indexes its own batch,
evaluates every rule's trigram query against the posting lists, and runs the regex only on the
candidates. Posting lists do not grow with the corpus, and no shuffle is needed.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from candlewick.llm.tables import doc_id
from candlewick.llm.tasks import Columns, map_batches, to_utf8_bytes
from candlewick.llm.trigram_index import (
    Query,
    TrigramIndex,
    build_trigram_query,
    get_query_trigrams,
)

_RESULT_SCHEMA = (
    "doc_id long, findings array<struct<kind: string, start: long, stop: long>>"
)
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    Reports the leftmost non-overlapping matches whose capture `group` has at least `min_chars`
    characters. Character classes and case folding are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1

    @property
    def compiled(self) -> re.Pattern[str]:
        """The compiled regular expression."""
        return re.compile(self.pattern, re.ASCII)

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the (start, stop) offsets of each full match that satisfies `min_chars`."""
        for match in self.compiled.finditer(text):
            if len(match[self.group] or "") >= self.min_chars:
                yield match.span()


# Generic patterns for strings that look like secrets.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The published formats of common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bauthorization: *bearer +[\w.~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]{4,}@"),
)


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = GENERIC_RULES + FORMAT_RULES
) -> DataFrame:
    """Return each row's `doc_id` and `findings`: `kind`, with `start` and `stop` in code points.

    Findings are sorted by start offset, with ties broken by rule order. Findings from different
    rules may overlap. A rule with no required trigrams is run on every text.

    Null or empty text has no findings, and text is never truncated. Ids pass through and may be
    null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    queries = [build_trigram_query(rule.compiled) for rule in rules]
    rows = documents.select(doc_id(), to_utf8_bytes("text"))
    return map_batches(
        rows, partial(_scan, tuple(rules), queries), _RESULT_SCHEMA, _BATCH_BYTES
    )


def _scan(
    rules: Sequence[SecretRule], queries: Sequence[Query], batch: pa.RecordBatch
) -> Columns:
    texts = [text.decode(errors="replace") for text in batch["text"].to_pylist()]
    index = TrigramIndex(
        list(map(str.encode, texts)), set().union(*map(get_query_trigrams, queries))
    )
    findings: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for rule, query in zip(rules, queries):
        for doc_index in index.candidates(query).tolist():
            findings[doc_index] += [
                (rule.kind, *span) for span in rule.spans(texts[doc_index])
            ]
    sorted_findings = [
        sorted(doc_findings, key=lambda finding: finding[1])
        for doc_findings in findings
    ]
    return {"doc_id": batch["doc_id"], "findings": sorted_findings}
