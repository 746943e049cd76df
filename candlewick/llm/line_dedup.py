"""Deduplicate lines within edit distance 1 using a deletion-neighbourhood join.

Two lines are one edit apart when deleting a character from one gives the other, or deleting the
same position from both gives the same string. Each line therefore emits itself and its deletion
variants as hashed join keys, and the resulting candidate pairs are verified by edit distance.

Emitting every deletion variant would shuffle one row per character of the corpus, so candidates are
pruned by segment first: if a line matches no other line with a whole segment deleted, it cannot
match with one character of that segment deleted. Lines start as two halves, and matching segments
are split until they are short. Pruning never drops a variant that has a match.

A segment consists of a `fragment` of a line, its `offset`, and a `context` hash of the rest of the
line. Each line is segmented twice: as is, and with `extra` = 1 as the longer line of a pair, using
the boundaries of a line one character shorter. Only built-in Spark functions are used.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    posexplode,
    right,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from candlewick.llm.tables import (
    document_key,
    materialize_to_scratch,
    with_group_aggregates,
)
from candlewick.operators.reshape import union_all

_NUM_SEGMENTS = 12
_SHORT_SEGMENT_CHARS = 12
# The initial segments of a line, as (`extra`, half index) pairs.
_HALVES = ((0, 0), (0, 1), (1, 0), (1, 1))
_NO_POSITION = -1


def remove_repeated_lines(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """Remove each line that is at most one character edit from an earlier line of the corpus.

    Text is split on `\\n`, and lines are ordered by `doc_id`, then by position in the document.
    Lines are compared against the original input, including lines that are themselves removed.
    A line shorter than `min_chars` matches only exact duplicates, since one edit changes its
    meaning. Blank lines are always kept.

    Returns every row with the deduplicated `text`, the original line count `n_lines`, and
    `n_removed`. Existing columns with those names are overwritten; all others pass through. Null
    text stays null and has no lines, empty text is one blank line, and lines are never truncated.
    Null ids sort last. Rows with the same id are ordered by text hash; if their text also matches,
    they are treated as one document and each gets its result. Empty input returns no rows.
    """
    texts = documents.select(document_key().alias("doc"), "text")
    distinct_lines = materialize_to_scratch(_distinct_lines(texts), "distinct-lines")
    candidates = materialize_to_scratch(
        _find_candidate_lines(texts, distinct_lines, min_chars), "suspect-lines"
    )
    near_duplicates = _verify_candidate_pairs(
        _match_deletion_variants(_find_short_segments(candidates)), candidates
    )
    labeled_lines = union_all(
        locations.select("place.doc", col("place.number").alias(label))
        for label, locations in (("first", distinct_lines), ("near", near_duplicates))
    )
    kept_numbers = array_except(collect_list("first"), collect_list("near")).alias(
        "kept"
    )
    return _rebuild_documents(
        documents,
        materialize_to_scratch(
            labeled_lines.groupBy("doc").agg(kept_numbers), "kept-lines"
        ),
    )


def _has_word(line: Column) -> Column:
    return line.rlike(r"\S")


def _line_segment(
    parent: Mapping[str, Column], extra: Column, index: Column, n_segments: int
) -> Column:
    """Return one of `n_segments` equal parts of `parent`, with the rest hashed into its context."""
    fragment = parent["fragment"]
    size = length(fragment).cast("long") - extra
    start, stop = (
        floor(size * boundary / n_segments).cast("int")
        for boundary in (index, index + 1)
    )
    prefix = left(fragment, start)
    suffix = substr(fragment, stop + extra + 1)
    return struct(
        xxhash64(parent["context"], size, index, prefix, suffix).alias("context"),
        (parent["offset"] + start).alias("offset"),
        substr(fragment, start + 1, stop + extra - start).alias("fragment"),
    )


def _line_half(line: Column, extra: Column, half: Column) -> Column:
    return _line_segment(
        {"context": lit(0), "offset": lit(0), "fragment": line}, extra, half, 2
    )


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct line's first location (`place`), `n_chars` and per-half contexts."""
    line = col("line")
    lines = texts.select("doc", posexplode(split("text", "\n")).alias("number", "line"))
    contexts = [
        _line_half(line, lit(extra), lit(half))["context"].alias(
            f"context_{extra}_{half}"
        )
        for extra, half in _HALVES
    ]
    return (
        lines.filter(_has_word(line))
        .groupBy(xxhash64(line).alias("hash"), length(line).alias("n_chars"), *contexts)
        .agg(F.min(struct("doc", "number")).alias("place"))
        .drop("hash")
    )


def _filter_matching_segments(segments: DataFrame) -> DataFrame:
    """Keep segments that share a context with another line, where at least one has `extra` = 0."""
    aggregates = count("*").alias("n_lines"), F.min("extra").alias("least_extra")
    is_match = (col("n_lines") > 1) & (col("least_extra") == 0)
    matches = with_group_aggregates(
        segments, "context", *aggregates, spread_by="place", having=is_match
    )
    return matches.select(segments.columns)


def _find_candidate_lines(
    texts: DataFrame, distinct_lines: DataFrame, min_chars: int
) -> DataFrame:
    """Return each `line` (and its `place`) that matches another outside one of its `halves`."""
    halves = [
        struct(
            lit(extra).alias("extra"),
            lit(half).alias("half"),
            col(f"context_{extra}_{half}").alias("context"),
        )
        for extra, half in _HALVES
    ]
    segments = distinct_lines.select("place", "n_chars", inline(array(*halves)))
    eligible_segments = segments.filter(
        col("n_chars") - col("extra") >= min_chars
    ).drop("n_chars")
    candidates_by_doc = (
        _filter_matching_segments(eligible_segments)
        .select("place.*", struct("extra", "half").alias("half"))
        .repartition("doc")
        .groupBy("doc", "number")
        .agg(collect_list("half").alias("halves"))
        .groupBy("doc")
        .agg(collect_list(struct("number", "halves")).alias("wanted"))
    )
    matched_docs = texts.join(candidates_by_doc.hint("shuffle_hash"), "doc")
    matched_docs = matched_docs.select(
        "doc", "wanted", split("text", "\n").alias("lines")
    )
    lines = matched_docs.select("doc", "lines", inline("wanted")).select(
        struct("doc", "number").alias("place"),
        get("lines", "number").alias("line"),
        "halves",
    )
    return lines.dropDuplicates(["place"])


def _find_short_segments(candidates: DataFrame) -> DataFrame:
    """Return every short segment in which a deletion could produce a match with another line."""
    halves = candidates.select("place", "line", inline("halves"))
    extra = col("extra")
    fragment = col("fragment")
    segments = halves.withColumn("stretch", _line_half(col("line"), extra, col("half")))
    segments = segments.select("place", "extra", "stretch.*")
    is_short = length(fragment) - extra <= _SHORT_SEGMENT_CHARS
    short_segments = [segments.filter(is_short)]
    while not (long_segments := segments.filter(~is_short)).isEmpty():
        subsegments = long_segments.withColumn(
            "part", explode(lit(list(range(_NUM_SEGMENTS))))
        )
        parent = {name: col(name) for name in long_segments.columns}
        subsegments = subsegments.withColumn(
            "stretch", _line_segment(parent, extra, col("part"), _NUM_SEGMENTS)
        )
        segments = materialize_to_scratch(
            _filter_matching_segments(
                subsegments.select("place", "extra", "stretch.*")
            ),
            "line-stretches",
        )
        short_segments.append(segments.filter(is_short))
    return reduce(DataFrame.union, short_segments)


def _match_deletion_variants(segments: DataFrame) -> DataFrame:
    """Pair each line's `place` with the earliest matching `partner` for each deletion variant.

    Lines of equal length must delete the same position. A longer line's variants match the
    unmodified shorter line, and two longer lines that share such a key may be more than one edit
    apart. The earliest partner per key can therefore be found without an all-pairs self-join.
    """
    fragment = col("fragment")
    deleted_pos = col("deleted")
    is_longer = col("extra") == 1
    positions = sequence(
        when(is_longer, 0).otherwise(_NO_POSITION), length(fragment) - 1
    )
    shortened = concat(left(fragment, deleted_pos), substr(fragment, deleted_pos + 2))
    variant = when(deleted_pos == _NO_POSITION, fragment).otherwise(shortened)
    key = xxhash64(
        "context", variant, when(is_longer, _NO_POSITION).otherwise(deleted_pos)
    )
    variants = segments.withColumn("deleted", explode(positions))
    matches = with_group_aggregates(
        variants.select("place", "extra", "offset", key.alias("key")),
        "key",
        count("*").alias("n_variants"),
        F.min("place").alias("earliest"),
        F.min(when(~is_longer, col("place"))).alias("earliest_shorter"),
        spread_by="place",
        having=col("n_variants") > 1,
    )
    partner = when(is_longer, col("earliest_shorter")).otherwise(col("earliest"))
    pairs = matches.filter(partner < col("place")).groupBy(
        "place", partner.alias("partner")
    )
    return pairs.agg(F.min("offset").alias("offset"))


def _verify_candidate_pairs(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the `place` of each line confirmed to be within one edit of its partner.

    Spark's `levenshtein` is quadratic even with a threshold, so it runs only on the matched
    segment, and the rest of the two lines is checked for equality.
    """
    partners = candidates.select(
        col("place").alias("partner"), col("line").alias("earlier")
    )
    line_pairs = pairs.join(candidates, "place").join(partners, "partner")
    line_columns = ("line", "earlier")
    prefix_len = col("offset")
    suffix_len = greatest(
        least(*map(length, line_columns)) - prefix_len - _SHORT_SEGMENT_CHARS, lit(0)
    )
    segments = [
        substr(line, prefix_len + 1, length(line) - prefix_len - suffix_len)
        for line in line_columns
    ]
    contexts = [
        concat(left(line, prefix_len), right(line, suffix_len)) for line in line_columns
    ]
    return line_pairs.filter(
        (contexts[0] == contexts[1]) & (levenshtein(*segments) <= 1)
    ).select("place")


def _rebuild_documents(documents: DataFrame, kept_lines: DataFrame) -> DataFrame:
    """Rebuild each document from its blank lines and the line numbers in `kept_lines`."""
    rows = documents.select(document_key().alias("doc"), struct("*").alias("row"))
    rows = rows.join(kept_lines.hint("shuffle_hash"), "doc", "left")
    lines = col("lines")
    blank_numbers = array_compact(
        transform(lines, lambda line, i: when(~_has_word(line), i))
    )
    kept_numbers = sort_array(concat(coalesce("kept", array()), blank_numbers))
    with_lines = rows.withColumn("lines", split("row.text", "\n")).withColumn(
        "kept", kept_numbers
    )
    n_lines, n_kept = (
        coalesce(array_size(x), lit(0)).cast("long") for x in (lines, "kept")
    )
    result = (
        col("row")
        .withField("text", array_join(transform("kept", lambda i: lines[i]), "\n"))
        .withField("n_lines", n_lines)
        .withField("n_removed", n_lines - n_kept)
    )
    return with_lines.select(result.alias("row")).select("row.*")
