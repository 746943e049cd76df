"""Running aggregates that stay parallel under data skew.

A window partitioned by ticker sends all rows of a ticker to one task. `OrderedGroups`
range-partitions hot groups into chunks of consecutive rows. Boundaries can fall anywhere in the
sort order, so even a single high-volume day is spread across tasks. Windows then run per chunk,
and only one row of totals per chunk is exchanged between chunks.

Sampling only determines the chunk boundaries. Results are exact for any choice of boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    row_number,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from candlewick.functions.columns import all_of
from candlewick.operators.hot_groups import (
    HotGroups,
    find_hot_groups,
    group_id,
    sample_one_in_n,
)
from candlewick.storage import materialize

CHUNK = "_chunk"

# Chunks are hash-partitioned, so using many small chunks keeps partitions balanced.
_CHUNKS_PER_PARTITION = 16
_SAMPLES_PER_CHUNK = 16
_MAX_BOUNDARIES = 2**14 - 1


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that can be reapplied to merge its partial results. Nulls are ignored.

    `in_order` aggregates sorted rows, `in_any_order` aggregates unsorted rows given their sort
    keys, and `combine` merges an earlier and a later partial result.
    """

    in_order: Callable[[Column], Column]
    in_any_order: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(
    F.sum, lambda value, _: F.sum(value), lambda a, b: coalesce(a + b, a, b)
)
MIN = MergeableAggregate(F.min, lambda value, _: F.min(value), least)
MAX = MergeableAggregate(F.max, lambda value, _: F.max(value), greatest)
LAST = MergeableAggregate(
    lambda value: last(value, ignorenulls=True),
    lambda value, sort_key: max_by(value, when(value.isNotNull(), sort_key)),
    lambda earlier, later: coalesce(later, earlier),
)


def sample_for_boundaries(
    df: DataFrame, hot: HotGroups, sample_on: str | None = None
) -> DataFrame:
    """Sample hot groups to choose chunk boundaries. The sample stays bounded for any group size."""
    chunk_rows = max(
        hot.threshold // _CHUNKS_PER_PARTITION, 2 * hot.n_rows // _MAX_BOUNDARIES
    )
    return sample_one_in_n(df, chunk_rows // _SAMPLES_PER_CHUNK, sample_on).filter(
        hot.contains
    )


def _position(keys: Sequence[str], order: Sequence[str]) -> Column:
    return struct(group_id(keys).alias("_group"), *order)


def _build_boundary_tree(
    sample: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[Column]:
    """Build a binary search tree of evenly spaced sample sort keys, with one array per level.

    The boundaries are literals in the query plan, so they are identical across plan branches and
    task retries.
    """
    group_window = Window.partitionBy("cut._group").orderBy("cut")
    boundaries = (
        sample.select(_position(keys, order).alias("cut"))
        .distinct()
        .withColumn("rank", row_number().over(group_window))
        .filter(col("rank") % _SAMPLES_PER_CHUNK == 0)
        .orderBy("cut")
        .limit(_MAX_BOUNDARIES)
    )
    serialized = [text for (text,) in boundaries.select(to_json("cut")).collect()]
    strides = [1 << bit for bit in reversed(range(len(serialized).bit_length()))]
    levels = [",".join(serialized[stride - 1 :: 2 * stride]) for stride in strides]
    level_type = ArrayType(boundaries.schema["cut"].dataType)
    return [from_json(lit(f"[{level}]"), level_type) for level in levels]


@dataclass(frozen=True)
class OrderedGroups:
    """A skew-aware window plan for rows grouped by `keys` and sorted ascending by `order`.

    Rows of a group that tie in `order` must be interchangeable. A plan gives correct results for
    any DataFrame with these columns, not only the one it was built from.
    """

    keys: Sequence[str]
    order: Sequence[str]
    is_hot: Column | None = None
    cut_tree: Sequence[Column] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sample_on: str | None = None,
    ) -> "OrderedGroups":
        """Build a plan for `df`. If `keys` is empty, all rows form one group."""
        hot = find_hot_groups(df, keys, sample_on)
        if hot is None:
            return cls(keys, order)
        return cls.cutting(hot, sample_for_boundaries(df, hot, sample_on), keys, order)

    @classmethod
    def cutting(
        cls,
        hot: HotGroups,
        sample: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
    ) -> "OrderedGroups":
        """Build a plan for known hot groups from the output of `sample_for_boundaries`."""
        return cls(keys, order, hot.contains, _build_boundary_tree(sample, keys, order))

    @property
    def is_split(self) -> bool:
        """Whether there are hot groups to split. If not, aggregates use a single regular window."""
        return self.is_hot is not None

    def settled(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive DataFrame if splitting hot groups would compute it twice."""
        return materialize(df, "ordered") if self.is_split else df

    def numbered(self, df: DataFrame, output_col: str = "place") -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running(
            df.withColumn(output_col, lit(1).cast("long")), {output_col: SUM}
        )

    def running(
        self, df: DataFrame, aggs: Mapping[str, MergeableAggregate]
    ) -> DataFrame:
        """Replace each column in `aggs` with its running aggregate within the group."""
        window = self.chunk_window() if self.is_split else self.group_window()
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        running_cols = {
            name: agg.in_order(col(name)).over(frame) for name, agg in aggs.items()
        }
        if not self.is_split:
            return df.withColumns(running_cols)
        chunked = self.chunked(df)
        return self.add_earlier_chunks(
            chunked.withColumns(running_cols), chunked, aggs
        ).drop(CHUNK)

    def group_window(self) -> WindowSpec:
        """Return the ordered window partitioned by group."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def chunk_window(self) -> WindowSpec:
        """Return the per-chunk window for the output of `chunked`.

        The chunk ID is the first partition column because that speeds up the sort.
        """
        return Window.partitionBy(CHUNK, *self.keys).orderBy(*self.order)

    def chunked(self, df: DataFrame) -> DataFrame:
        """Add a chunk ID that is non-decreasing within a hot group and 0 for all other groups."""
        sort_key = when(self.is_hot, _position(self.keys, self.order))
        df = df.withColumns({"_position": sort_key, CHUNK: lit(0)})
        for level in self.cut_tree:
            is_right_branch = get(level, col(CHUNK)) <= col("_position")
            df = df.withColumn(
                CHUNK, 2 * col(CHUNK) + when(is_right_branch, 1).otherwise(0)
            )
        return df.drop("_position")

    def add_earlier_chunks(
        self,
        partial: DataFrame,
        chunked: DataFrame,
        aggs: Mapping[str, MergeableAggregate],
    ) -> DataFrame:
        """Merge per-chunk running aggregates with the totals of the group's preceding chunks."""
        chunk_keys = [*self.keys, CHUNK]
        sort_key = struct(*self.order) if len(self.order) > 1 else col(self.order[0])
        chunk_totals = (
            chunked.filter(self.is_hot)
            .groupBy(*chunk_keys)
            .agg(
                *[
                    agg.in_any_order(col(c), sort_key).alias(c)
                    for c, agg in aggs.items()
                ]
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(CHUNK)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_totals = chunk_totals.withColumns(
            {c: agg.in_order(col(c)).over(preceding_window) for c, agg in aggs.items()}
        ).select(struct(*chunk_keys, *aggs).alias("_earlier"))
        prefix = col("_earlier")
        join_condition = all_of(col(key).eqNullSafe(prefix[key]) for key in chunk_keys)
        # Safe to broadcast: one row per chunk, at most `_MAX_BOUNDARIES` plus one per hot group.
        return (
            partial.join(broadcast(prefix_totals), join_condition, "left")
            .withColumns({c: agg.combine(prefix[c], col(c)) for c, agg in aggs.items()})
            .drop("_earlier")
        )
