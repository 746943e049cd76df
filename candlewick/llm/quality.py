"""Filter documents by quality using adaptive thresholds per language and source.

Text statistics are computed in one pass. Spark's mergeable quantile sketches (`percentile_approx`)
then summarise each signal per language and source: every task sketches its own rows and only the
sketches are shuffled, so a dominant source causes no skew. Each group's outlier thresholds are
derived from its quartiles and joined back to the documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    grouping_id,
    isnull,
    least,
    lit,
    percentile_approx,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from candlewick.functions.columns import all_of
from candlewick.llm import tables
from candlewick.llm.arrays import first_occurrence_indices, duplicate_mask
from candlewick.llm.tasks import Columns, batch_to_columns, map_batches, to_utf8_bytes

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOLS = b"#*$%&|<>"
_THRESHOLD_ROW_BYTES = 256


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two `COUNT_COLUMNS` with an upper threshold, and a lower one if `two_sided`.

    `min_spread` is a floor on a group's spread, so that a group of nearly identical texts does not
    reject every small deviation.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        """The ratio, computed from a document's count columns."""
        return try_divide(self.numerator, self.denominator)


@dataclass(frozen=True)
class QualityRules:
    """Settings for the two fixed base rules and the per-group outlier thresholds.

    `max_spreads` is the allowed deviation from the group median. One spread is the distance from
    the median to the nearer quartile, which outliers cannot inflate until they make up half of the
    group. A group with fewer than `min_group_size` documents passing the base rules falls back to
    the thresholds of its language, then to those of the whole corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_spreads: float = 10.0
    min_group_size: int = 30
    sketch_accuracy: int = 1000
    signals: tuple[QualitySignal, ...] = (
        QualitySignal("word_length", "word_chars", "n_words", 0.15, two_sided=True),
        QualitySignal("symbols", "n_symbols", "n_words", 0.01),
        QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.05),
        QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.045),
    )


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    broadcast_bytes: int = tables.BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `COUNT_COLUMNS`, `base_failed`, `failed_signals` and `kept`.

    Requires `lang` and `source` columns. `n_lines` counts non-blank lines, `n_dup_lines` those that
    duplicate an earlier line, and `n_repeat_words` the words covered by a repeated word trigram.
    Thresholds are inclusive and are computed from all documents that pass the base rules.

    Null or empty text has no words and fails the base rules, and text is never truncated. A null
    language or source forms its own group. Ids pass through and may be null; duplicate rows are
    counted separately. Other columns are ignored, and empty input returns no rows.
    """
    results = _apply_quality_rules(documents, rules, broadcast_bytes)
    return results.select(
        "doc.doc_id", *COUNT_COLUMNS, "base_failed", "failed_signals", "kept"
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns."""
    results = _apply_quality_rules(documents, rules, tables.BROADCAST_BYTES)
    rejected = results.filter(~col("kept")).select("doc", "group")
    rows = documents.select(*_key_columns(), struct("*").alias("row"))
    return rows.join(
        rejected.hint("shuffle_hash"), ["doc", "group"], "left_anti"
    ).select("row.*")


def _key_columns() -> list[Column]:
    """Return the document key and fixed-size hash keys for language and (language, source)."""
    language = xxhash64(isnull("lang"), "lang")
    group = xxhash64(language, isnull("source"), "source")
    return [
        tables.document_key().alias("doc"),
        language.alias("language"),
        group.alias("group"),
    ]


def _apply_quality_rules(
    documents: DataFrame, rules: QualityRules, broadcast_bytes: int
) -> DataFrame:
    rows = documents.select(*_key_columns(), to_utf8_bytes("text"))
    fields = [f"{name} {dtype}" for name, dtype in rows.drop("text").dtypes]
    schema = ", ".join([*fields, *(f"{column} long" for column in COUNT_COLUMNS)])
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    metrics = tables.materialize_to_scratch(
        map_batches(rows, _compute_text_counts, schema), "quality-signals"
    ).withColumn("base_failed", (n_words < rules.min_words) | too_repetitive)

    thresholds = tables.materialize_to_scratch(
        _compute_outlier_thresholds(metrics.filter(~col("base_failed")), rules),
        "quality-fences",
    )
    can_broadcast = thresholds.count() * _THRESHOLD_ROW_BYTES <= broadcast_bytes
    for level, key in enumerate(("group", "language")):
        level_thresholds = thresholds.filter(col("level") == level).select(
            key, col("fences").alias(f"of_{key}")
        )
        if can_broadcast:
            metrics = metrics.join(broadcast(level_thresholds), key, "left")
        else:
            metrics = tables.salted_lookup_join(
                metrics, level_thresholds, key, spread_by="doc"
            )
    corpus_thresholds = thresholds.filter(col("level") > 1).select("fences").scalar()
    results = metrics.withColumn(
        "fences", coalesce("of_group", "of_language", corpus_thresholds)
    )

    failures = [
        when(~_is_within_thresholds(signal), lit(signal.name))
        for signal in rules.signals
    ]
    results = results.withColumn("failed_signals", array_compact(array(*failures)))
    return results.withColumn(
        "kept", ~col("base_failed") & (size("failed_signals") == 0)
    )


def _compute_outlier_thresholds(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute thresholds per large enough group (`level` 0) and language (1), and corpus-wide."""

    def signal_bounds(signal: QualitySignal) -> Column:
        quartiles = percentile_approx(
            signal.value, [0.25, 0.5, 0.75], rules.sketch_accuracy
        )
        q1, median, q3 = (quartiles[i] for i in range(3))
        spread = greatest(least(median - q1, q3 - median), lit(signal.min_spread))
        margin = rules.max_spreads * spread
        return struct((median - margin).alias("low"), (median + margin).alias("high"))

    group_stats = metrics.rollup("language", "group").agg(
        grouping_id().alias("level"),
        count("*").alias("n_documents"),
        struct(
            *(signal_bounds(signal).alias(signal.name) for signal in rules.signals)
        ).alias("fences"),
    )
    return group_stats.filter(
        (col("n_documents") >= rules.min_group_size) | (col("level") > 1)
    )


def _is_within_thresholds(signal: QualitySignal) -> Column:
    bounds = col("fences")[signal.name]
    conditions = [signal.value <= bounds["high"], signal.value >= bounds["low"]]
    return all_of(conditions if signal.two_sided else conditions[:1])


def _compute_text_counts(batch: pa.RecordBatch) -> Columns:
    counts = zip(*map(_counts, batch["text"].to_pylist()))
    return {**batch_to_columns(batch), **dict(zip(COUNT_COLUMNS, counts))}


def _counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    n_repeat_words = 0
    if len(set(trigrams)) < len(trigrams):
        is_repeated = duplicate_mask(first_occurrence_indices(trigrams))
        n_repeat_words = np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
