"""Helpers for running Python functions on size-bounded Arrow batches in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import candlewick
from candlewick import storage
from candlewick.llm.arrays import lengths_to_offsets, find_runs

Batch = pa.RecordBatch | pa.Table
Columns = Mapping[str, Any]

BATCH_BYTES = 1 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(candlewick.__file__).parent
    buffer = io.BytesIO()
    if (
        package_dir.is_dir()
    ):  # otherwise it was loaded from an archive that Spark already ships
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = storage.scratch_folder(spark, "library")
        path = f"{folder}/{folder.rpartition('/')[2]}.zip"
        storage.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(storage.full_uri(spark, path))
    _shipped_contexts.add(spark.sparkContext)


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary").alias(column)


def column_to_numpy(batch: Batch, column: str) -> np.ndarray:
    """Convert a column without nulls to a NumPy array."""
    return batch[column].to_numpy(zero_copy_only=False)


def batch_to_columns(batch: Batch) -> Columns:
    """Return a batch's columns by name. Map functions may return columns beyond their schema."""
    return dict(zip(batch.column_names, batch.columns))


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that builds a batch with this Spark schema from named arrays or lists."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_pydict(dict(columns), arrow_schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to each partition, passed as an iterator of Arrow batches.

    A batch holds at most `batch_bytes` in its binary columns plus one row, so task memory depends
    on that limit and the largest row rather than on the partition size.
    """
    ship_library(df.sparkSession)
    make_batch = make_batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in _split_batch(batch, batch_bytes)
        )
        return map(make_batch, func(chunks))

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like `map_partitions`, but apply a stateless `func` to each batch."""
    return map_partitions(df, lambda batches: map(func, batches), schema, batch_bytes)


def _split_batch(batch: pa.RecordBatch, batch_bytes: int) -> Iterator[pa.RecordBatch]:
    row_sizes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in (pa.binary(), pa.large_binary()):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    for start, length in zip(
        *find_runs(lengths_to_offsets(row_sizes)[:-1] // batch_bytes)
    ):
        yield batch.slice(start, length)
