"""Global ranking and top-k selection without a single-partition sort of the full table."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, struct

from candlewick.functions.columns import safe_lit, named_struct
from candlewick.operators.hot_groups import sample_one_in_n
from candlewick.operators.ordered_groups import OrderedGroups
from candlewick.storage import materialize

_BLOCK = "_block"
_NUMBER_BLOCKS = 4096
_BOUND_RANK = 64


def top_k(rows: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the first `k` rows in sort order, with the 1-based rank prepended as `place`."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(k).select(row_number.alias("place"), "*")


def prefilter_top_k(
    rows: DataFrame, k: int, order_by: Sequence[str], sample_on: str | None = None
) -> DataFrame:
    """Return a superset of the first `k` rows in ascending order, typically about `2 * k` rows.

    In a top-k query, every scan task sends its top `k` rows to a single task, a bottleneck when
    both `k` and the task count are large. Filtering on an upper bound, estimated from a sample and
    then validated, removes most of those rows.
    """
    sample_df = sample_one_in_n(rows, 2 * k // _BOUND_RANK, sample_on).select(*order_by)
    smallest_keys = sample_df.orderBy(*order_by).limit(_BOUND_RANK).collect()
    if len(smallest_keys) < _BOUND_RANK:
        return rows
    candidates_df = rows.filter(at_or_before(smallest_keys[-1]))
    return candidates_df if candidates_df.count() >= k else rows


def at_or_before(key: Row) -> Column:
    """Build a predicate for rows that sort at or before `key`. Key columns must be non-null.

    The leading column is also compared separately to enable Parquet predicate pushdown.
    """
    fields = key.asDict()
    leading_col = next(iter(fields))
    return (col(leading_col) <= safe_lit(key[0])) & (
        struct(*fields) <= named_struct(**fields)
    )


def numbered(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `place`, a global 1-based row number in ascending order, to a DataFrame of any size."""
    materialized_df = materialize(rows, "numbered")
    return OrderedGroups.of(materialized_df, [], order_by).numbered(materialized_df)


class RankIndex:
    """Index for looking up rows by position in a total order.

    `block` is a low-cardinality integer expression that is non-decreasing in sort order, such as
    the day number. Per-block row counts identify the block containing a position, so only that
    block needs to be sorted.
    """

    def __init__(self, rows: DataFrame, order_by: Sequence[str], block: Column):
        self._order = order_by
        self._rows = rows.select(block.cast("long").alias(_BLOCK), *order_by)
        block_counts = sorted(self._rows.groupBy(_BLOCK).count().collect())
        self._blocks = [block_id for block_id, _ in block_counts]
        self._rows_before = [0, *accumulate(count for _, count in block_counts)]

    @classmethod
    def of_numbers(cls, rows: DataFrame, column: str) -> "RankIndex":
        """Build an index over a column of distinct numbers, using equal-width blocks."""
        value = col(column).cast("double")
        min_value, max_value = rows.agg(F.min(value), F.max(value)).first()
        block_width = (
            (max_value - min_value) / _NUMBER_BLOCKS if min_value != max_value else 1.0
        )
        return cls(rows, [column], floor((value - lit(min_value)) / block_width))

    @property
    def n_rows(self) -> int:
        """The total row count."""
        return self._rows_before[-1]

    def keys_at(self, positions: Sequence[int]) -> dict[int, Row]:
        """Return the sort key at each of the given 1-based positions."""
        position_map = {}
        for position in positions:
            if not 1 <= position <= self.n_rows:
                raise IndexError(f"position {position} is outside 1 to {self.n_rows}")
            index = bisect_left(self._rows_before, position) - 1
            position_map[self._blocks[index], position - self._rows_before[index]] = (
                position
            )
        if not position_map:
            return {}
        block_ids, local_ranks = zip(*position_map)
        candidates_df = self._rows.filter(col(_BLOCK).isin(*block_ids))
        matches = (
            OrderedGroups.of(candidates_df, [_BLOCK], self._order)
            .numbered(candidates_df)
            .filter(col("place").isin(*local_ranks))
            .select(struct(_BLOCK, "place"), struct(*self._order))
            .collect()
        )
        return {position_map[loc]: key for loc, key in matches if loc in position_map}


def get_lower_median(rows: DataFrame, column: str) -> int | None:
    """Return the maximum of the lowest `n // 2` of `n` distinct integers, or None if `n < 2`."""
    index = RankIndex.of_numbers(rows, column)
    midpoint = index.n_rows // 2
    return index.keys_at([midpoint])[midpoint][column] if midpoint else None
