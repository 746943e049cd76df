"""Pack training rows and their bootstrap counts into one byte per feature and per tree."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count, groupby, islice, takewhile
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from candlewick.execution import cached
from candlewick.operators.forest_draws import bootstrap, sample_rows

_MAX_BINS = 32  # a larger-than-expected sample can add one or two bins
_THRESHOLD_SAMPLE_ROWS = 10_000
_BLOCK_ROWS = 2**15  # small enough for one tree's working set to fit in the CPU cache
_TASK_ROWS = 1_000_000
_IDS_PER_PARTITION = 2**33  # ID range per partition in `monotonically_increasing_id`
_BLOCK_PART_SCHEMA = "partition long, block long, kind string, content binary"


@dataclass(frozen=True)
class BaggedSamples:
    """All training rows, stored in blocks of three arrays with one column per training row.

    The arrays hold the feature bins, the target and each tree's bootstrap counts. A value's bin
    is the number of its feature's `thresholds` that are less than it.
    """

    spark: SparkSession
    blocks: RDD
    thresholds: list[np.ndarray]
    n_trees: int
    seed: int


@contextmanager
def drawn_samples(
    rows: DataFrame, features: Sequence[str], n_trees: int, seed: int
) -> Iterator[BaggedSamples]:
    """Yield bagged samples, persisted until exit. They depend on partitioning and row order."""
    columns = [
        col(c).cast("double").alias(f"_{i}")
        for i, c in enumerate((*features, "target"))
    ]
    with cached(rows.select(columns)) as values:
        n_rows = values.count()
        fraction = _THRESHOLD_SAMPLE_ROWS / max(n_rows, _THRESHOLD_SAMPLE_ROWS)
        sample = sample_rows(
            values.select(values.columns[:-1]), fraction, seed
        ).toArrow()
        thresholds = [
            _find_bin_thresholds(
                c.to_numpy(), fraction * n_rows, min(_MAX_BINS, n_rows)
            )
            for c in sample
        ]
        parts = _pack_blocks(values, thresholds, n_trees, seed)
        blocks = _blocks(
            parts, values.rdd.getNumPartitions(), n_rows, len(columns), n_trees
        )
        try:
            blocks.persist(StorageLevel.MEMORY_AND_DISK)
            yield BaggedSamples(rows.sparkSession, blocks, thresholds, n_trees, seed)
        finally:
            blocks.unpersist()


def _find_bin_thresholds(
    sample: np.ndarray, expected_size: float, n_bins: int
) -> np.ndarray:
    """Return midpoints for approximate quantile bins. Any sample size shortfall counts as zeros."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    n_zeros = expected_size - counts.sum()
    if n_zeros > 1e-6:
        idx = np.searchsorted(values, 0)
        values = np.insert(values, idx, 0)
        counts = np.insert(counts.astype(float), idx, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    thresholds = []
    cum_counts = np.cumsum(counts).tolist()
    target_count = stride = expected_size / n_bins
    for midpoint, current_count, next_count in zip(
        midpoints, cum_counts, cum_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
            target_count += stride
    return np.array(thresholds)


def _pack_blocks(
    values: DataFrame, thresholds: list[np.ndarray], n_trees: int, seed: int
) -> DataFrame:
    """Serialize each `block` of each `partition` as two binary rows: bins and bootstrap counts."""

    def split_batches(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple]:
        for batch in batches:
            while len(batch):
                ids = batch["id"].to_numpy()
                block = int(ids[0]) // width
                end = int(np.searchsorted(ids, (block + 1) * width))
                yield block, batch[:end]
                batch = batch[end:]

    def group_by_block(
        batches: Iterable[pa.RecordBatch], width: int
    ) -> Iterator[tuple]:
        for block, group in groupby(split_batches(batches, width), itemgetter(0)):
            yield block, [
                c.to_numpy()
                for c in pa.Table.from_batches([batch for _, batch in group])
            ]

    def bin_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, (_, partition, *features, target) in group_by_block(
            batches, _BLOCK_ROWS
        ):
            if not np.isfinite(features).all():
                raise ValueError("a training row has a null, NaN or infinite feature")
            if not np.isin(target, (0, 1)).all():
                raise ValueError("a training row has a target other than 0 or 1")
            bins = np.array(
                [*map(np.searchsorted, thresholds, features), target]
            ).astype(np.uint8)
            key = {"partition": int(partition[0]), "block": block}
            yield pa.RecordBatch.from_pylist(
                [{**key, "kind": "bins", "content": bins.tobytes()}]
            )

    def count_samples(partition: int, sampled_ids: Iterator[int]) -> Iterator[tuple]:
        width = _BLOCK_ROWS * n_trees
        chunks = takewhile(
            len, (np.fromiter(islice(sampled_ids, width), np.int64) for _ in count())
        )
        for block, (ids,) in group_by_block(
            (pa.record_batch({"id": chunk}) for chunk in chunks), width
        ):
            counts = np.bincount(ids - block * width).astype(np.uint8)
            yield partition, block, "drawn", counts.tobytes()

    row_id = monotonically_increasing_id() % _IDS_PER_PARTITION
    indexed = values.select(
        row_id.alias("id"), spark_partition_id().alias("partition"), "*"
    )
    trees = explode(sequence(lit(0), lit(n_trees - 1))).alias("tree")
    pairs = indexed.select("id", trees).select(
        (col("id") * n_trees + col("tree")).alias("id")
    )
    bag_counts = bootstrap(pairs, seed).mapPartitionsWithIndex(count_samples)
    bins = indexed.mapInArrow(bin_features, _BLOCK_PART_SCHEMA)
    return values.sparkSession.createDataFrame(bag_counts, _BLOCK_PART_SCHEMA).union(
        bins
    )


def _blocks(
    parts: DataFrame, n_partitions: int, n_rows: int, n_columns: int, n_trees: int
) -> RDD:
    """Deserialize packed rows into blocks, balanced over the fewest tasks that use all cores."""

    def unpack_blocks(rows: Iterable[Row]) -> Iterator[tuple[np.ndarray, ...]]:
        for _, group in groupby(rows, itemgetter("partition", "block")):
            arrays = {row.kind: np.frombuffer(row.content, np.uint8) for row in group}
            bins = arrays["bins"].reshape(n_columns, -1)
            bag_counts = arrays.get("drawn", np.zeros(0, np.uint8))
            bag_counts = np.pad(
                bag_counts, (0, bins.shape[1] * n_trees - len(bag_counts))
            )
            yield bins[:-1], bins[-1], bag_counts.reshape(-1, n_trees).T.copy()

    n_cores = parts.sparkSession.sparkContext.defaultParallelism
    target_tasks = n_cores * math.ceil(n_rows / (n_cores * _TASK_ROWS))
    n_tasks = max(1, min(target_tasks, n_rows // _BLOCK_ROWS))
    global_block_id = col("block") * n_partitions + col("partition")
    repartitioned = parts.repartitionById(
        n_tasks, (global_block_id % n_tasks).cast("int")
    )
    return repartitioned.sortWithinPartitions("partition", "block").rdd.mapPartitions(
        unpack_blocks
    )
