"""A corpus packed into compressed blocks, for multi-pass operators.

A block is the unit of pre-aggregation: it emits one row per distinct key, however often the key
occurs in it, and later receives the corpus-wide results for those keys. Blocks are materialized in
the shared scratch directory, so their ids and contents survive executor loss.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

from candlewick.llm.tables import repartition_round_robin, materialize_to_scratch
from candlewick.llm.tasks import (
    Columns,
    make_batch_builder,
    map_batches,
    map_partitions,
)

BLOCK_BYTES = 2 << 20

_RANK_BITS = 33  # a block id's low bits are its index in the partition; the rest, the partition id


@dataclass(frozen=True)
class Block:
    """A batch of complete documents, with the `text` column stored as UTF-8 bytes."""

    number: int
    rows: pa.RecordBatch

    def texts(self) -> list[bytes]:
        """Return the text of each row."""
        return self.rows["text"].to_pylist()

    def label(self, n_rows: int) -> Columns:
        """Build the `block` column, the key that joins output rows back to this block."""
        return {"block": np.full(n_rows, self.number)}


@dataclass(frozen=True)
class Blocks:
    """A materialized table of blocks."""

    table: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        sort_by: tuple[str, ...] = (),
    ) -> "Blocks":
        """Pack each partition into blocks without a shuffle, optionally sorting each block."""

        def serialize_batch(batch: pa.RecordBatch) -> Columns:
            if sort_by:
                batch = batch.sort_by([(column, "ascending") for column in sort_by])
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            return {"payload": [sink.getvalue().to_pybytes()]}

        packed_df = map_batches(df, serialize_batch, "payload binary", block_bytes)
        return cls(
            materialize_to_scratch(
                packed_df.withColumn("block", monotonically_increasing_id()), "blocks"
            )
        )

    def map(self, func: Callable[[Block], Columns], schema: str) -> DataFrame:
        """Apply `func` to every block."""
        return map_partitions(
            self.table,
            lambda batches: (
                func(_deserialize_block(row))
                for batch in batches
                for row in batch.to_pylist()
            ),
            schema,
        )

    def map_with(
        self,
        side_df: DataFrame,
        func: Callable[[Block, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with `side_df` on `block`, and apply `func` to each group."""
        make_batch = make_batch_builder(schema)

        def process_group(block_table: pa.Table, side_table: pa.Table) -> pa.Table:
            (row,) = block_table.to_pylist()
            return pa.Table.from_batches(
                [make_batch(func(_deserialize_block(row), side_table))]
            )

        block_index, n_indices = self._turns
        grouped_blocks, grouped_side = (
            repartition_round_robin(
                df.withColumn("turn", block_index), "turn", n_indices
            ).groupBy("block", "turn")
            for df in (self.table, side_df)
        )
        return grouped_blocks.cogroup(grouped_side).applyInArrow(process_group, schema)

    @cached_property
    def _turns(self) -> tuple[Column, int]:
        """Return a compact index for the sparse block ids, and its exclusive upper bound."""
        partition_id = shiftright("block", _RANK_BITS)
        rank = col("block") % (1 << _RANK_BITS)
        n_partitions, n_ranks = (
            1 + (n or 0)
            for n in self.table.agg(F.max(partition_id), F.max(rank)).first()
        )
        return (partition_id * n_ranks + rank).cast("int"), n_partitions * n_ranks

    def shared_keys(self, extract_keys: Callable[[Block], np.ndarray]) -> DataFrame:
        """Return each (`block`, `key`) pair whose key has a corpus-wide `total` of two or more.

        Pre-aggregation limits skew: even the most frequent `key` contributes only one of the
        thousands of rows that each block emits.
        """

        def count_keys(block: Block) -> Columns:
            keys, counts = np.unique(extract_keys(block), return_counts=True)
            return {**block.label(len(keys)), "key": keys, "n": counts}

        total = F.sum("n").over(Window.partitionBy("key")).alias("total")
        totals_df = self.map(count_keys, "block long, key long, n long").select(
            "block", "key", total
        )
        return materialize_to_scratch(totals_df.filter(col("total") > 1), "shared-keys")


def _deserialize_block(row: Columns) -> Block:
    return Block(row["block"], pa.ipc.open_stream(row["payload"]).read_next_batch())
