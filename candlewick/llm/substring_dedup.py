"""Exact substring deduplication that keeps the first occurrence, based on recompression.

1. Recompression rounds assign each word window an anchor: a high-level symbol shared by all copies
   of the window (see `recompression`). Adjacent windows usually have the same anchor.
2. Spark counts anchor occurrences. A window whose anchor occurs once cannot be a duplicate.
3. Passages around shared anchors are shuffled together and sorted in corpus order, and their
   windows are compared exactly. Hashes only partition the work; they never decide a removal.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, xxhash64
from xxhash import xxh32_intdigest

from candlewick.llm.arrays import first_occurrence_indices, find_runs
from candlewick.llm.blocks import BLOCK_BYTES, Block, Blocks
from candlewick.llm.recompression import anchors
from candlewick.llm.spans import MARKS_SCHEMA, SPANS_TYPE, Removals
from candlewick.llm.tables import doc_id, materialize_to_scratch
from candlewick.llm.tasks import Columns, map_partitions, column_to_numpy, to_utf8_bytes
from candlewick.llm.words import Words

# A null `text` marks a passage that is already known to be a duplicate.
_PASSAGES_SCHEMA = f"{MARKS_SCHEMA}, group long, doc_id long, tie long, text binary"
_RESULT_SCHEMA = (
    f"doc_id long, n_words long, n_removed long, removed {SPANS_TYPE}, text binary"
)


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 20,
    group_size: int = 2000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs earlier in the corpus.

    Earlier means a smaller `doc_id`, or an earlier start in the same document. Windows are matched
    against the original input. Returns one row per document with `doc_id`, `n_words`, `n_removed`,
    the `removed` spans of word positions, and `text`, the remaining words joined by single spaces.
    An anchor with more than `group_size` occurrences is salted into groups of about that size,
    which does not affect the result.

    Null or empty texts have no words, and long texts are never truncated. Null ids sort last. Rows
    that share an id are separate documents ordered by text hash, so one of several identical rows
    keeps its words. Other columns are ignored, and empty input produces empty output.
    """
    if window < 1 or group_size < 1:
        raise ValueError("window and group_size must be positive")
    docs_df = documents.select(
        doc_id(), xxhash64("text").alias("tie"), to_utf8_bytes("text")
    )
    blocks = Blocks.of(docs_df, block_bytes, sort_by=("doc_id", "tie"))
    shared = blocks.shared_keys(partial(_find_anchor_occurrences, window))
    passages = blocks.map_with(
        shared, partial(_find_candidate_passages, window, group_size), _PASSAGES_SCHEMA
    )
    sorted_passages = passages.repartition("group").sortWithinPartitions(
        "group", asc_nulls_last("doc_id"), "tie", "block", "start"
    )
    marks = materialize_to_scratch(
        map_partitions(
            sorted_passages, partial(_mark_duplicate_windows, window), MARKS_SCHEMA
        ),
        "repeats",
    )
    return blocks.map_with(marks, _remove_marked_spans, _RESULT_SCHEMA).withColumn(
        "text", col("text").cast("string")
    )


def _find_anchor_occurrences(window: int, block: Block) -> np.ndarray:
    words = Words.of(block.texts())
    anchor_keys, occurrence_ids = anchors(words, window)
    starts, _ = words.windows(window)
    run_starts, _ = find_runs(occurrence_ids[starts])
    return anchor_keys[starts[run_starts]]


def _find_candidate_passages(
    window: int, group_size: int, block: Block, shared: pa.Table
) -> Columns:
    """Return a block's windows that have shared anchors, merging consecutive ones into passages.

    Duplicates within the block are resolved locally, so each block shuffles the text of a distinct
    window at most once.
    """
    words = Words.of(block.texts())
    starts, doc_indices = words.windows(window)
    anchor_keys = anchors(words, window)[0][starts]
    totals = (
        shared["total"]
        .take(pc.index_in(anchor_keys, shared["key"]))
        .fill_null(0)
        .to_numpy()
    )
    starts, doc_indices, groups, totals = (
        a[totals > 0] for a in (starts, doc_indices, anchor_keys, totals)
    )

    is_duplicate = first_occurrence_indices(words.phrases(starts, window)) < np.arange(
        len(starts)
    )
    is_hot_key = ~is_duplicate & (totals > group_size)
    hashes = np.fromiter(
        map(xxh32_intdigest, words.phrases(starts[is_hot_key], window)), np.int64
    )
    groups[is_hot_key] += hashes % (totals[is_hot_key] // group_size + 1)
    groups[is_duplicate] = (
        block.number + doc_indices[is_duplicate]
    )  # any even distribution works

    run_starts, n_windows = find_runs(
        starts - np.arange(len(starts)), doc_indices, groups, is_duplicate
    )
    starts, doc_indices, n_words = (
        starts[run_starts],
        doc_indices[run_starts],
        n_windows + window - 1,
    )
    return {
        **block.label(len(run_starts)),
        "start": starts,
        "stop": starts + n_words,
        "group": groups[run_starts],
        "doc_id": block.rows["doc_id"].take(doc_indices),
        "tie": block.rows["tie"].take(doc_indices),
        "text": pa.array(
            list(words.phrases(starts, n_words)), pa.binary(), is_duplicate[run_starts]
        ),
    }


def _mark_duplicate_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the spans of previously seen windows, keeping only one group's state across batches."""
    current_group, seen_windows = None, []
    for batch in batches:
        known_duplicates = batch.filter(batch["text"].is_null())
        yield {
            column: known_duplicates[column] for column in ("block", "start", "stop")
        }
        batch = batch.filter(batch["text"].is_valid())
        if not batch.num_rows:
            continue

        words = Words.of(batch["text"].to_pylist())
        starts, row_indices = words.windows(window)
        windows = list(words.phrases(starts, window))
        first_indices = first_occurrence_indices(chain(seen_windows, windows))
        is_duplicate = (first_indices < np.arange(len(first_indices)))[
            len(seen_windows) :
        ]

        groups = column_to_numpy(batch, "group")
        if groups[-1] != current_group:
            current_group, seen_windows = groups[-1], []
        seen_windows.extend(
            compress(
                windows,
                (~is_duplicate & (groups[row_indices] == current_group)).tolist(),
            )
        )

        starts = starts[is_duplicate]
        row_indices = row_indices[is_duplicate]
        run_starts, n_windows = find_runs(starts - np.arange(len(starts)), row_indices)
        row_indices = row_indices[run_starts]
        starts = (
            column_to_numpy(batch, "start")[row_indices]
            + starts[run_starts]
            - words.offsets[row_indices]
        )
        stops = starts + n_windows + window - 1
        yield {
            "block": column_to_numpy(batch, "block")[row_indices],
            "start": starts,
            "stop": stops,
        }


def _remove_marked_spans(block: Block, marks: pa.Table) -> Columns:
    words = Words.of(block.texts())
    removals = Removals.of(marks, words.offsets)
    return {
        "doc_id": block.rows["doc_id"],
        "n_words": words.lengths,
        "n_removed": removals.n_removed(),
        "removed": removals.spans(),
        "text": [
            padded_text[:-1]
            for padded_text in removals.remainders(words.data, words.starts)
        ],
    }
