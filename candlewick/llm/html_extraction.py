"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Words have positive scores and tags negative ones, so a text-dense article has a positive total and
the surrounding boilerplate does not (Pasternack and Roth, 2009). One linear scan finds the best
contiguous region. The weights are learned from pages that label their content with `<article>`,
`<main>` or the equivalent attributes, and are then applied to unlabelled pages as well.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from candlewick.llm.html_tokens import INLINE_TAGS, Token, tokenize
from candlewick.llm.tasks import Columns, map_batches, map_partitions, to_utf8_bytes

# Elements that structure body text, and elements used for page layout.
_PROSE_TAGS = (
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td th "
    "thead tr ul"
).split()
_LAYOUT_TAGS = "article body center div hr main section other furniture".split()

# Prior probability that a token of each kind is part of the main content.
_PRIOR_SHARES = {
    "text": 0.7,
    "link": 0.2,
    **dict.fromkeys([*INLINE_TAGS, *_PROSE_TAGS], 0.9),
    **dict.fromkeys(_LAYOUT_TAGS, 0.15),
    "a": 0.4,
}
_PRIOR_TOKENS = 50
_LABELLED_BLOCK_COST = 0.1
_LABEL_HINT_PATTERN = r"(?i)<article|<main|articleBody|role\s*=\s*.?main"


@dataclass(frozen=True)
class TokenWeights:
    """Token counts by kind, as (count inside labelled content, total count)."""

    counts: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    def scores(self) -> dict[str, float]:
        """Return the score for each token kind: positive per word, negative per tag."""
        scores = {}
        for kind, prior in _PRIOR_SHARES.items():
            n_content, n_total = self.counts.get(kind, (0, 0))
            content_prob = (n_content + _PRIOR_TOKENS * prior) / (
                n_total + _PRIOR_TOKENS
            )
            scores[kind] = (
                content_prob
                if kind in ("text", "link")
                else math.log(max(content_prob, 0.01))
            )
        return scores


def fit_weights(pages: DataFrame, max_pages: int = 5000) -> TokenWeights:
    """Count tokens inside and outside the content of at most `max_pages` labelled pages.

    The sample consists of the distinct pages with the smallest hashes, so the weights do not depend
    on row order or partitioning, and duplicate pages count once.
    """
    if max_pages < 1:
        raise ValueError("max_pages must be positive")
    labelled = pages.filter(col("html").rlike(_LABEL_HINT_PATTERN))
    labelled = labelled.select(xxhash64("html").alias("hash"), to_utf8_bytes("html"))
    sample_hashes = labelled.select("hash").distinct().orderBy("hash").limit(max_pages)
    sample = labelled.filter(
        col("hash") <= sample_hashes.agg(F.max("hash")).first()[0]
    ).distinct()
    partial_counts = map_partitions(
        sample, _count_token_kinds, "kind string, inside long, n long"
    )
    totals = partial_counts.groupBy("kind").agg(F.sum("inside"), F.sum("n")).collect()
    return TokenWeights(
        {kind: (n_content, n_total) for kind, n_content, n_total in totals}
    )


def extract_main_text(
    pages: DataFrame, weights: TokenWeights | None = None
) -> DataFrame:
    """Return each page's `page_id`, `url` and main `text`, fitting `weights` on `pages` if omitted.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with `\\n`. Scripts, styles and boilerplate such as ads are removed even inside the
    highest-scoring region. Ties resolve to the first region.

    Null, empty and wordless pages produce an empty string, malformed HTML is parsed on a
    best-effort basis, and long pages are never truncated. Ids and URLs pass through and may be null
    or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    scores = (weights or fit_weights(pages)).scores()
    input_df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), to_utf8_bytes("html")
    )
    return map_batches(
        input_df,
        partial(_extract_batch, scores),
        "page_id long, url string, text string",
    )


def find_max_score_region(scores: Iterable[float]) -> slice:
    """Return the maximum-sum slice (Kadane's algorithm), which is empty if no score is positive."""
    best_region, best_sum = slice(0, 0), 0.0
    start, running_sum = 0, 0.0
    for stop, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = stop, 0.0
        elif running_sum > best_sum:
            best_region = slice(start, stop)
            best_sum = running_sum
    return best_region


def main_text(html: str, scores: Mapping[str, float]) -> str:
    """Return the text of a page's highest-scoring region, expanded to block boundaries.

    If the page labels its main content, words outside that content score zero, and block tags
    inside it incur only a fraction of their usual penalty.
    """
    tokens = tokenize(html)
    is_labelled = any(token.is_marked for token in tokens)

    def score_token(token: Token) -> float:
        if token.text is not None:
            is_outside_content = is_labelled and not token.is_marked
            return (
                0.0
                if is_outside_content
                else scores[token.kind] * len(token.text.split())
            )
        is_discounted = token.is_marked and token.ends_block
        return scores[_token_kind(token)] * (
            _LABELLED_BLOCK_COST if is_discounted else 1
        )

    start, stop, _ = find_max_score_region(map(score_token, tokens)).indices(
        len(tokens)
    )
    while start > 0 and not tokens[start - 1].ends_block:
        start -= 1
    while 0 < stop < len(tokens) and not tokens[stop].ends_block:
        stop += 1
    return _render_text(tokens[start:stop])


def _token_kind(token: Token) -> str:
    is_known_tag = token.kind in _PRIOR_SHARES and token.kind not in ("text", "link")
    return token.kind if token.text is not None or is_known_tag else "other"


def _render_text(tokens: Sequence[Token]) -> str:
    blocks: list[list[str]] = [[]]
    for token in tokens:
        if token.ends_block:
            blocks.append([])
        else:
            blocks[-1].append(" " if token.kind == "br" else token.text or "")
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def _decode_pages(batch: pa.RecordBatch) -> Iterator[str]:
    return (html.decode(errors="replace") for html in batch["html"].to_pylist())


def _count_token_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    content_counts = Counter[str]()
    total_counts = Counter[str]()
    for tokens in (
        tokenize(html) for batch in batches for html in _decode_pages(batch)
    ):
        if any(token.is_marked for token in tokens):
            for token in tokens:
                count = 1 if token.text is None else len(token.text.split())
                content_counts[_token_kind(token)] += count * token.is_marked
                total_counts[_token_kind(token)] += count
    yield {
        "kind": list(total_counts),
        "inside": [content_counts[kind] for kind in total_counts],
        "n": list(total_counts.values()),
    }


def _extract_batch(scores: Mapping[str, float], batch: pa.RecordBatch) -> Columns:
    texts = [main_text(html, scores) for html in _decode_pages(batch)]
    return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
