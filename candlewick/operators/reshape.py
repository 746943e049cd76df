"""Helpers for computing multiple aggregates in a single pass and reshaping them into rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
)

from candlewick.functions.columns import named_struct

_COPIES_PER_CHUNK = 20_000


def aggregate_to_rows(
    df: DataFrame,
    row_specs: Iterable[Mapping[str, object]],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and entry in `row_specs`, using a single aggregation.

    Each entry maps output column names to aggregate expressions or literals.
    """
    structs = array(*[named_struct(**spec) for spec in row_specs])
    return (
        df.groupBy(*group_by)
        .agg(structs.alias("_figures"))
        .select(*group_by, inline("_figures"))
    )


def to_long_format(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into `column_name` and double `value`, retaining the `keep` columns.

    Unlike `unpivot`, this preserves the input partitioning, so a later window needs no shuffle.
    """
    pairs = [
        named_struct(column_name=name, value=col(name).cast("double"))
        for name in columns
    ]
    return df.select(*keep, inline(array(*pairs)))


def repeat_rows(df: DataFrame, count_col: str, n_partitions: int) -> DataFrame:
    """Repeat each distinct row `count_col` times, partitioned and sorted by row values alone.

    Large counts are first split into chunks to distribute the work across tasks.
    """
    count = col(count_col)
    chunk_starts = sequence(lit(0), count - 1, lit(_COPIES_PER_CHUNK))
    chunk_size = least(count - col("_start"), lit(_COPIES_PER_CHUNK)).cast("int")
    chunks_df = df.withColumn("_start", explode(chunk_starts))
    return (
        chunks_df.repartition(n_partitions, *chunks_df.columns)
        .sortWithinPartitions(*chunks_df.columns)
        .withColumn("_copy", explode(array_repeat(lit(True), chunk_size)))
        .drop(count_col, "_start", "_copy")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def to_metric_rows(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Union two-column DataFrames into rows of `section`, string `item` and double `value`."""
    return union_all(
        df.toDF("item", "value").select(
            lit(section).alias("section"),
            col("item").cast("string"),
            col("value").cast("double"),
        )
        for section, df in sections.items()
    )
