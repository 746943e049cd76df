"""Remove all copies of long duplicated byte strings using a distributed suffix sort.

Shuffling each suffix with its own bytes would multiply the corpus size by the match length.
Instead, each suffix is keyed by a content-defined anchor suffix a short distance ahead of it
(`suffix_sort.find_anchor_changes`). Consecutive suffixes with the same anchor are shuffled as one
*run* of bytes.

Suffixes are sorted by their anchor's prefix (the *lead*), their distance to the anchor, their own
bytes and a hash of their position, so equal suffixes are adjacent.

1. Runs whose lead occurs once in the corpus cannot match and are filtered out before the shuffle.
2. Sampled bounds range-partition the suffixes into buckets. Bounds can fall between equal leads and
   even between equal suffixes, so a very frequent passage spreads over many buckets.
3. Each bucket sorts its suffixes by multikey quicksort and marks adjacent duplicates.
4. The suffixes at the ends of each bucket are compared across bucket boundaries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, xxhash64
from xxhash import xxh3_64_intdigest

from candlewick.llm import arrays
from candlewick.llm.blocks import BLOCK_BYTES, Block, Blocks
from candlewick.llm.spans import MARKS_SCHEMA, SPANS_TYPE, Removals
from candlewick.llm.suffix_sort import find_anchor_changes, multikey_quicksort
from candlewick.llm.tables import (
    doc_id,
    repartition_round_robin,
    materialize_to_scratch,
)
from candlewick.llm.tasks import (
    Batch,
    Columns,
    make_batch_builder,
    map_batches,
    column_to_numpy,
    to_utf8_bytes,
)

# Caps the number of range bounds collected and broadcast. Beyond this limit, buckets grow instead.
MAX_BUCKETS = 1 << 17

_SAMPLES_PER_BUCKET, _MIN_SAMPLES = 64, 16_000
_ROUTED_BYTES = 1 << 18

# `anchor` is relative to the run's `start`. Among identical runs in a block, only one has `text`.
_RUNS_SCHEMA = f"{MARKS_SCHEMA}, anchor long, text binary"
_RESULT_SCHEMA = (
    f"doc_id long, n_bytes long, n_removed long, removed {SPANS_TYPE}, kept binary"
)


@dataclass(frozen=True)
class _MatchLengths:
    """The number of bytes compared for a suffix (`length`) and for its anchor (`lead`)."""

    length: int
    lead: int


def remove_repeated_bytes(
    documents: DataFrame,
    length: int = 200,
    bucket_runs: int = 40_000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of `length` UTF-8 bytes that occurs more than once in the corpus.

    All copies are removed, including overlapping ones. Substrings never cross document boundaries
    and are matched against the original input. Returns one row per document with `doc_id`,
    `n_bytes`, `n_removed`, the maximal `removed` spans, and the `kept` bytes, which are binary
    because a span may end inside a character. `bucket_runs` sets the target number of runs per
    bucket and does not affect the result.

    Null texts are treated as empty, and long texts are never truncated. Ids are passed through and
    may be null or non-unique; identical rows count as duplicates. Other columns are ignored, and
    empty input produces empty output.
    """
    if length < 1 or bucket_runs < 1:
        raise ValueError("length and bucket_runs must be positive")
    shape = _MatchLengths(length, lead=math.ceil(length / 3))
    blocks = Blocks.of(documents.select(doc_id(), to_utf8_bytes("text")), block_bytes)
    shared = blocks.shared_keys(lambda block: _find_runs(shape, block)["key"])
    candidates = blocks.map_with(
        shared, partial(_extract_shared_runs, shape), f"{_RUNS_SCHEMA}, is_copy boolean"
    )
    candidates = materialize_to_scratch(candidates, "suffix-runs")
    runs = candidates.filter(col("text").isNotNull()).withColumn(
        "tie", xxhash64("block", "start")
    )
    marks = candidates.filter("is_copy").select("block", "start", "stop")
    return blocks.map_with(
        marks.union(_find_duplicate_spans(runs, shape, bucket_runs)),
        _remove_marked_spans,
        _RESULT_SCHEMA,
    )


def _find_duplicate_spans(
    runs: DataFrame, shape: _MatchLengths, bucket_runs: int
) -> DataFrame:
    """Return the spans of suffixes that match another suffix."""
    range_bounds = runs.sparkSession.sparkContext.broadcast(
        _sample_range_bounds(runs, shape, bucket_runs)
    )
    bucketed = map_batches(
        runs,
        lambda batch: _assign_buckets(shape, range_bounds.value, batch),
        f"{_RUNS_SCHEMA}, bucket int",
        _ROUTED_BYTES,
    )
    spans_schema = f"{MARKS_SCHEMA}, edge binary"
    make_batch = make_batch_builder(spans_schema)

    def sort_bucket(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            map(make_batch, _sort_bucket(shape, bucket))
        ).combine_chunks()

    buckets = repartition_round_robin(
        bucketed, "bucket", len(range_bounds.value[0]) + 1
    ).groupBy("bucket")
    spans = materialize_to_scratch(
        buckets.applyInArrow(sort_bucket, spans_schema), "sorted-suffixes"
    )
    # Each bucket emits a given `edge` at most twice, which bounds the window partition size.
    boundary_spans = spans.filter(col("edge").isNotNull()).withColumn(
        "copies", count("*").over(Window.partitionBy("edge"))
    )
    local_duplicates = spans.filter(col("edge").isNull())
    return local_duplicates.union(
        boundary_spans.filter(col("copies") > 1).drop("copies")
    ).drop("edge")


def _find_runs(shape: _MatchLengths, block: Block) -> Columns:
    """Return a block's `data` and each run's `start`, `stop`, `anchor` and lead hash (`key`)."""
    texts = block.texts()
    data = b"".join(texts)
    offsets = arrays.lengths_to_offsets(list(map(len, texts)))
    changes, anchors = find_anchor_changes(data, shape.length, shape.lead)
    starts = np.union1d(changes, offsets[offsets < len(data)])
    text_ends = offsets[np.searchsorted(offsets, starts, side="right")]
    stops = np.minimum(np.append(starts, len(data))[1:] + shape.length - 1, text_ends)
    starts, stops = (
        positions[stops - starts >= shape.length] for positions in (starts, stops)
    )
    anchors = anchors[np.searchsorted(changes, starts, side="right") - 1]
    leads = arrays.iter_slices(data, anchors, anchors + shape.lead)
    keys = np.fromiter(map(xxh3_64_intdigest, leads), np.uint64).view(np.int64)
    return {
        "data": data,
        "start": starts,
        "stop": stops,
        "anchor": anchors - starts,
        "key": keys,
    }


def _extract_shared_runs(
    shape: _MatchLengths, block: Block, shared: pa.Table
) -> Columns:
    runs = _find_runs(shape, block)
    is_shared = np.isin(runs["key"], column_to_numpy(shared, "key"))
    starts, stops, anchors = (
        runs[column][is_shared] for column in ("start", "stop", "anchor")
    )
    first_indices = arrays.first_occurrence_indices(
        arrays.iter_slices(runs["data"], starts, stops)
    )
    is_first = first_indices == np.arange(len(first_indices))
    texts = arrays.iter_slices(runs["data"], starts, np.where(is_first, stops, starts))
    return {
        **block.label(len(starts)),
        "start": starts,
        "stop": stops,
        "anchor": anchors,
        "text": pa.array(list(texts), pa.binary(), ~is_first),
        "is_copy": arrays.duplicate_mask(first_indices),
    }


class _RunBatch:
    """A batch of runs in one contiguous buffer. Suffix `i` of a run starts at byte offset `i`."""

    def __init__(self, shape: _MatchLengths, batch: Batch):
        self.shape, self.batch = shape, batch
        self.blocks = column_to_numpy(batch, "block")
        self.starts = column_to_numpy(batch, "start")
        self.anchors = column_to_numpy(batch, "anchor")
        sizes = column_to_numpy(batch, "stop") - self.starts
        self.data = b"".join(batch["text"].to_pylist())
        self.origins = arrays.lengths_to_offsets(sizes)[:-1]
        self.n_suffixes = sizes - shape.length + 1

    def leads(self) -> np.ndarray:
        """Return the leading bytes of each run's anchor suffix."""
        return arrays.byte_ngram_view(self.data, f"S{self.shape.lead}")[
            self.origins + self.anchors
        ]

    def sort_keys(
        self, run_indices: np.ndarray, suffix_offsets: np.ndarray
    ) -> np.ndarray:
        """Build binary sort keys for the given suffixes."""
        fields = [
            self.leads()[run_indices],
            (self.anchors[run_indices] - suffix_offsets).astype(">u4"),
            arrays.byte_ngram_view(self.data, f"S{self.shape.length}")[
                self.origins[run_indices] + suffix_offsets
            ],
            column_to_numpy(self.batch, "tie")[run_indices],
        ]
        keys = np.hstack(
            [field.view(np.uint8).reshape(-1, field.itemsize) for field in fields]
        )
        return keys.view(f"S{keys.shape[1]}").ravel()

    def spans(
        self, run_indices: np.ndarray, start_offsets: np.ndarray, counts: np.ndarray
    ) -> Columns:
        """Return the block-relative span covering `counts` consecutive suffixes of each run."""
        starts = self.starts[run_indices] + start_offsets
        stops = starts + counts + self.shape.length - 1
        return {"block": self.blocks[run_indices], "start": starts, "stop": stops}

    def texts(
        self, run_indices: np.ndarray, start_offsets: np.ndarray, counts: np.ndarray
    ) -> list[bytes]:
        """Return the bytes covering `counts` consecutive suffixes of each run."""
        starts = self.origins[run_indices] + start_offsets
        return list(
            arrays.iter_slices(
                self.data, starts, starts + counts + self.shape.length - 1
            )
        )


def _sample_range_bounds(
    runs: DataFrame, shape: _MatchLengths, bucket_runs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bucket lower bounds, evenly spaced in a sorted sample of keys, and their leads."""
    n_runs = max(runs.count(), 1)
    n_buckets = min(math.ceil(n_runs / bucket_runs), MAX_BUCKETS)

    def sample_suffix_keys(batch: pa.RecordBatch) -> Columns:
        sampled_runs = _RunBatch(shape, batch)
        suffix_offsets = column_to_numpy(batch, "tie") % sampled_runs.n_suffixes
        return {
            "key": sampled_runs.sort_keys(
                np.arange(batch.num_rows), suffix_offsets
            ).tolist()
        }

    n_samples = max(_SAMPLES_PER_BUCKET * n_buckets, _MIN_SAMPLES)
    sample = runs.sample(min(1.0, n_samples / n_runs), seed=0)
    keys = materialize_to_scratch(
        map_batches(sample, sample_suffix_keys, "key binary"), "suffix-sample"
    )
    partitioned_keys = keys.repartitionByRange(n_buckets, "key")
    min_keys = partitioned_keys.groupBy(spark_partition_id()).agg(F.min("key"))
    bound_keys = np.array(sorted(bytes(key) for _, key in min_keys.collect()), "S")
    return bound_keys, bound_keys.astype(f"S{shape.lead}")


def _assign_buckets(
    shape: _MatchLengths, range_bounds: tuple[np.ndarray, np.ndarray], batch: Batch
) -> Columns:
    """Assign runs to buckets. A run whose lead matches a range bound's is split as needed."""
    runs, (bound_keys, bound_leads) = _RunBatch(shape, batch), range_bounds
    leads = runs.leads()
    buckets = np.searchsorted(bound_leads, leads)
    is_unsplit = buckets == np.searchsorted(bound_leads, leads, side="right")
    unsplit_runs = np.flatnonzero(is_unsplit)
    counts = runs.n_suffixes * ~is_unsplit

    split_runs = arrays.parent_indices(counts)
    suffix_offsets = arrays.ranges(0, counts)
    suffix_buckets = np.searchsorted(
        bound_keys, runs.sort_keys(split_runs, suffix_offsets), side="right"
    )
    segment_starts, segment_sizes = arrays.find_runs(split_runs, suffix_buckets)

    run_indices = np.concatenate((unsplit_runs, split_runs[segment_starts]))
    start_offsets = np.concatenate(
        (np.zeros_like(unsplit_runs), suffix_offsets[segment_starts])
    )
    counts = np.concatenate((runs.n_suffixes[unsplit_runs], segment_sizes))
    return {
        **runs.spans(run_indices, start_offsets, counts),
        "anchor": runs.anchors[run_indices] - start_offsets,
        "text": runs.texts(run_indices, start_offsets, counts),
        "bucket": np.concatenate(
            (buckets[unsplit_runs], suffix_buckets[segment_starts])
        ),
    }


def _sort_bucket(shape: _MatchLengths, bucket: pa.Table) -> Iterator[Columns]:
    """Yield the duplicate spans within a bucket, and its boundary suffixes as `edge`."""
    runs = _RunBatch(shape, bucket)
    first_indices = arrays.first_occurrence_indices(bucket["text"].to_pylist())
    distinct_runs = np.flatnonzero(first_indices == np.arange(len(first_indices)))
    anchor_starts = (runs.origins + runs.anchors)[distinct_runs]
    single_partition = np.array([len(distinct_runs)])
    order, ties = multikey_quicksort(
        runs.data, anchor_starts, shape.lead, single_partition
    )
    runs_by_lead = distinct_runs[order]
    lead_ranks = np.cumsum(~ties)

    # One row per run and one column per suffix, plus a sentinel column that terminates every span.
    is_duplicate = np.zeros((len(first_indices), runs.n_suffixes.max() + 1), bool)
    anchors = runs.anchors[runs_by_lead]
    n_suffixes = runs.n_suffixes[runs_by_lead]
    for distance in range(anchors.max() + 1):
        has_suffix = (anchors >= distance) & (anchors - distance < n_suffixes)
        if not has_suffix.any():
            continue
        run_indices = runs_by_lead[has_suffix]
        suffix_offsets = anchors[has_suffix] - distance
        _, partition_sizes = arrays.find_runs(lead_ranks[has_suffix])
        starts = runs.origins[run_indices] + suffix_offsets
        order, ties = multikey_quicksort(
            runs.data, starts, shape.length, partition_sizes
        )
        matches = order[ties | np.roll(ties, -1)]
        is_duplicate[run_indices[matches], suffix_offsets[matches]] = True
        edge_indices = np.unique(order[[0, -1]])
        edges = (
            run_indices[edge_indices],
            suffix_offsets[edge_indices],
            np.ones_like(edge_indices),
        )
        yield {**runs.spans(*edges), "edge": runs.texts(*edges)}

    is_duplicate_run = arrays.duplicate_mask(first_indices)
    is_duplicate[is_duplicate_run] = (
        np.arange(is_duplicate.shape[1]) < runs.n_suffixes[is_duplicate_run, None]
    )
    run_indices, transitions = np.nonzero(np.diff(is_duplicate, prepend=False))
    marks = runs.spans(
        run_indices[::2], transitions[::2], transitions[1::2] - transitions[::2]
    )
    yield {**marks, "edge": pa.nulls(len(run_indices) // 2, pa.binary())}


def _remove_marked_spans(block: Block, marks: pa.Table) -> Columns:
    texts = block.texts()
    sizes = list(map(len, texts))
    removals = Removals.of(marks, arrays.lengths_to_offsets(sizes))
    return {
        "doc_id": block.rows["doc_id"],
        "n_bytes": sizes,
        "n_removed": removals.n_removed(),
        "removed": removals.spans(),
        "kept": removals.remainders(b"".join(texts)),
    }
