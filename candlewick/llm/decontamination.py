"""Detect benchmark passages in training documents by winnowing (Schleimer et al., 2003).

Both sides hash their word k-grams and keep the minimum hash in each sliding window. A window of
k-grams spans exactly the required match length, so any shared passage of that length produces the
same fingerprint at the same offset on both sides. After a join on fingerprint, each candidate match
is extended to the surrounding words and verified against the benchmark text.

Only built-in Spark functions are used. As long as the benchmark is small enough to broadcast,
document words and fingerprints are never shuffled.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from candlewick.functions.columns import named_struct
from candlewick.llm import tables
from candlewick.llm.tables import (
    broadcast_if_small,
    document_key,
    materialize_to_scratch,
    join_results,
)

# Runs of non-alphanumeric ASCII characters.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# A k-gram is packed as its hash with its position in the low bits, so ties resolve to the leftmost.
_POSITION_BITS = 30
_ROW_BYTES = 64


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    broadcast_bytes: int = tables.BROADCAST_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hits`, `item_ids` and `contaminated` columns to `documents`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A passage
    is `window` consecutive words of a benchmark item (`item_id`, `text`), or all words of a shorter
    item. `hits` lists the word spans that match a passage, `n_hit` counts the words they cover, and
    `item_ids` lists the matched items. A document is contaminated if `n_hit` is positive and at
    least `min_percent` percent of `n_words`.

    Null and empty texts have no words on either side, and long texts are never truncated. Item ids
    are deduplicated; an item with a null id can match but is not listed. Document ids may be null
    or duplicated, and each row gets the result for its own text. Other columns pass through unless
    they share a name with one of the five output columns. Empty input returns no rows, and an empty
    benchmark flags no documents.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = documents.select(document_key().alias("doc"), "text")
    matches = materialize_to_scratch(
        _match_passages(texts, benchmark, window, broadcast_bytes), "benchmark-hits"
    )
    n_words = size(_split_words(coalesce("text", lit("")))).cast("long")
    joined, result_col = join_results(documents.withColumn("n_words", n_words), matches)
    n_hit = coalesce(f"{result_col}.n_hit", lit(0))
    array_cols = {
        name: coalesce(f"{result_col}.{name}", array()) for name in ("hits", "item_ids")
    }
    contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
    return joined.withColumns(
        {"n_hit": n_hit, **array_cols, "contaminated": contaminated}
    ).drop(result_col)


def _split_words(text: Column) -> Column:
    return array_remove(split(text, _SEPARATOR_PATTERN), "")


def _tokenize(text: Column) -> Column:
    # `lower` is much faster than `translate`, but also changes non-ASCII letters.
    is_ascii = octet_length(text) == F.length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return _split_words(when(is_ascii, lower(text)).otherwise(translated))


def _ngram_size(span: int) -> int:
    """Return k: over half the span, and at least 4 if possible, as shorter ones match by chance."""
    return max(span // 2 + 1, min(span, 4))


def _winnowing_params(span: int) -> Column:
    """Return the `k` and window size `n_grams` that guarantee a match of `span` words is found."""
    return named_struct(
        span=span, k=_ngram_size(span), n_grams=span - _ngram_size(span) + 1
    )


def _applicable_winnowing_params(spans: list[int]) -> Column:
    """Return the `_winnowing_params` for each span that fits within the row's `words`."""
    return F.filter(
        array(*map(_winnowing_params, spans)),
        lambda params: params["span"] <= size("words"),
    )


def _sliding_reduce(
    df: DataFrame, size_col: str, max_size: int, combine: Callable[..., Column]
) -> DataFrame:
    """Reduce each sliding window of `size_col` elements in the `least` array with `combine`.

    Each step combines the array with a shifted copy of itself, doubling the range each element
    covers. This takes only a few operations per window and avoids allocating an array for each.
    """
    for width in (1 << step for step in range((max_size - 1).bit_length())):
        shift = greatest(least(col(size_col) - width, lit(width)), lit(0))
        slices = (
            F.slice("least", start, size("least") - shift) for start in (1, shift + 1)
        )
        df = df.withColumn("least", zip_with(*slices, lambda a, b: combine(a, b)))
    return df


def _winnow(df: DataFrame, window: int) -> DataFrame:
    """Add `least`, the minimum k-gram per window of `span` words. Rows need at least one window."""
    hashed = df.withColumn("least", transform("words", lambda word: xxhash64(word)))
    grams = _sliding_reduce(hashed, "k", _ngram_size(window), xxhash64)
    packed_grams = transform(
        "least", lambda gram, start: shiftleft(gram, _POSITION_BITS) + start
    )
    return _sliding_reduce(
        grams.withColumn("least", packed_grams), "n_grams", _ngram_size(window), least
    )


def _gram_fingerprint(gram: Column) -> Column:
    return shiftright(gram, _POSITION_BITS).alias("fingerprint")


def _gram_position(gram: Column) -> Column:
    return gram.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")


def _build_benchmark_passages(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's passages with their `length`, `fingerprint` and fingerprint `offset`.

    Items shorter than `window` need a smaller guarantee threshold (`span`). These spans are rounded
    down to powers of two, so documents are winnowed only a few times regardless of item lengths.
    """
    words = col("words")
    length = col("length")
    start = col("start")
    items = benchmark.select("item_id", _tokenize(col("text")).alias("words"))
    items = items.withColumn("length", least(size(words), lit(window)))
    spans = [window, *(1 << bit for bit in reversed(range(window.bit_length())))]
    items = items.select(
        "*", inline(F.slice(_applicable_winnowing_params(spans), 1, 1))
    )
    passage_grams = F.slice("least", 1, size(words) - length + 1)
    return (
        _winnow(items, window)
        .select("*", posexplode(passage_grams).alias("start", "gram"))
        .select(
            "item_id",
            "span",
            "length",
            _gram_fingerprint(col("gram")),
            (_gram_position(col("gram")) - start).alias("offset"),
            array_join(F.slice(words, start + 1, length), " ").alias("passage"),
        )
        .distinct()
    )


def _match_passages(
    texts: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """Return `hits`, `n_hit` and `item_ids` for each `doc` that contains a benchmark passage."""
    passages = materialize_to_scratch(
        _build_benchmark_passages(benchmark, window), "benchmark-passages"
    )
    estimated_size = coalesce(F.sum(octet_length("passage") + _ROW_BYTES), lit(0))
    n_bytes, n_passages, spans = passages.agg(
        estimated_size, count("*"), collect_set("span")
    ).first()
    # Deduplicate so the join does not fan out to every passage that shares a fingerprint.
    fingerprint_index = passages.select("fingerprint", "offset", "length").distinct()
    passage_items = passages.select("passage", "item_id")

    fingerprint_index = broadcast_if_small(
        fingerprint_index, n_passages * _ROW_BYTES, broadcast_bytes
    )
    candidates = _fingerprint_documents(texts, spans or [window], window).join(
        fingerprint_index, "fingerprint"
    )
    start = col("position") - col("offset")
    candidate_words = F.slice(
        "context", greatest(start - col("context_start"), lit(0)) + 1, "length"
    )
    candidate_passages = candidates.filter(start >= 0).select(
        "doc",
        struct(start.alias("start"), (start + col("length")).alias("stop")).alias(
            "hit"
        ),
        when(
            size(candidate_words) == col("length"), array_join(candidate_words, " ")
        ).alias("passage"),
    )
    verified = candidate_passages.join(
        broadcast_if_small(passage_items, n_bytes, broadcast_bytes), "passage"
    )
    matches = verified.groupBy("doc").agg(
        sort_array(collect_set("hit")).alias("hits"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return matches.withColumn("n_hit", _count_covered_positions(col("hits")))


def _fingerprint_documents(
    texts: DataFrame, spans: list[int], window: int
) -> DataFrame:
    """Return each document's fingerprints with the surrounding words needed to verify a match."""
    df = texts.select("doc", _tokenize(col("text")).alias("words"))
    df = _winnow(df.select("*", inline(_applicable_winnowing_params(spans))), window)
    gram = col("gram")
    context_start = greatest(_gram_position(gram) - window, lit(0))
    return df.select(
        "doc", "words", explode(array_distinct("least")).alias("gram")
    ).select(
        "doc",
        _gram_fingerprint(gram),
        _gram_position(gram).alias("position"),
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, 2 * window).alias("context"),
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions in the union of `spans`, which must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_stop = greatest(acc["reach"], span["stop"])
        n_added = max_stop - greatest(acc["reach"], span["start"])
        return struct((acc["n"] + n_added).alias("n"), max_stop.alias("reach"))

    initial = struct(lit(0).cast("long").alias("n"), lit(0).alias("reach"))
    return aggregate(spans, initial, merge_span)["n"]
