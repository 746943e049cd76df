"""Data skew utilities: hot group detection, repartitioning and salted joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Session configs that bound the skew threshold. Regardless of their share of the rows, groups
# below the minimum are never hot, and groups above the maximum always are.
MIN_GROUP_ROWS_KEY = "spark.candlewick.skew.minGroupRows"
MAX_GROUP_ROWS_KEY = "spark.candlewick.skew.maxGroupRows"

# Session config: target rows per task for non-hot groups in `repartition_for_window`.
TASK_ROWS_KEY = "spark.candlewick.skew.taskRows"

_DEFAULTS = {
    MIN_GROUP_ROWS_KEY: 100_000,
    MAX_GROUP_ROWS_KEY: 2_000_000,
    TASK_ROWS_KEY: 250_000,
}

_MAX_HOT_GROUPS = 8192
_SAMPLES_PER_HOT_GROUP = 128
_SALTS_PER_PARTITION = 8


def group_id(keys: Sequence[str]) -> Column:
    """Hash the grouping keys into a group ID. `keys` may be empty."""
    return xxhash64(lit(0), *keys)


def sample_one_in_n(df: DataFrame, n: int, sample_on: str | None = None) -> DataFrame:
    """Sample approximately one in `n` rows.

    If `sample_on` names a stored column of unique values, sampling is a plain filter that Spark
    can push down below expensive operations such as JSON parsing.
    """
    n = max(1, n)
    if sample_on is None:
        return df.sample(1 / n, seed=0)
    return df.filter(xxhash64(sample_on) % n == 0)


@dataclass(frozen=True)
class HotGroups:
    """The membership predicate, estimated total row count and size threshold of the hot groups."""

    contains: Column
    n_rows: int
    threshold: int


def _get_int_conf(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def _get_shuffle_partitions(spark: SparkSession) -> int:
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_groups(
    df: DataFrame, keys: Sequence[str], sample_on: str | None = None
) -> HotGroups | None:
    """Return the groups whose estimated size exceeds the skew threshold, or None.

    The threshold is the average row count per shuffle partition, clamped to the limits set by
    `MIN_GROUP_ROWS_KEY` and `MAX_GROUP_ROWS_KEY`.
    """
    return estimate_group_sizes(df, keys, sample_on)[0]


def estimate_group_sizes(
    df: DataFrame, keys: Sequence[str], sample_on: str | None = None
) -> tuple[HotGroups | None, int]:
    """Return the hot groups (or None) and the estimated total row count of all other groups.

    Only the largest few thousand groups are collected. Each remaining group holds a small share
    of the rows and uses the regular query plans, which are exact and can spill to disk.
    """
    spark = df.sparkSession
    partitions = _get_shuffle_partitions(spark)
    min_rows = _get_int_conf(spark, MIN_GROUP_ROWS_KEY)
    sample_interval = max(1, min_rows // _SAMPLES_PER_HOT_GROUP)
    total_and_largest = (
        sample_one_in_n(df, sample_interval, sample_on)
        .select(group_id(keys).alias("group"))
        .rollup("group")
        .count()
        .orderBy(desc("count"), asc_nulls_first("group"))
        .limit(max(partitions, _MAX_HOT_GROUPS) + 1)
    )
    sizes = {
        group: count * sample_interval for group, count in total_and_largest.collect()
    }
    n_rows = sizes.pop(None, 0)
    threshold = max(
        min(n_rows // partitions, _get_int_conf(spark, MAX_GROUP_ROWS_KEY)), min_rows
    )
    hot = {group: size for group, size in sizes.items() if size > threshold}
    n_hot = sum(hot.values())
    return (
        HotGroups(group_id(keys).isin(*hot), n_hot, threshold) if hot else None
    ), n_rows - n_hot


def repartition_for_window(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by `keys` to bound window task size, given the estimated row count `n_rows`.

    Spark sizes tasks by compressed bytes and caps their number at the shuffle partition count.
    A sort needs many times that much memory, especially if rows are exploded after the shuffle.
    """
    spark = df.sparkSession
    n_tasks = math.ceil(n_rows / _get_int_conf(spark, TASK_ROWS_KEY))
    if n_tasks <= 1:
        return df
    return df.repartition(max(n_tasks, spark.sparkContext.defaultParallelism), *keys)


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    sample_on: str | None = None,
) -> DataFrame:
    """Run an `inner`, `left` or `left_anti` join against a lookup table with unique join keys.

    Hot keys are salted to spread their rows across tasks, and their lookup rows are replicated
    once per salt value.
    """
    hot_groups = find_hot_groups(df, keys, sample_on)
    if hot_groups is None:
        return df.join(lookup, list(keys), how)
    n_salts = _SALTS_PER_PARTITION * hot_groups.n_rows // hot_groups.threshold
    salt_buckets = when(hot_groups.contains, n_salts).otherwise(1).cast("long")
    row_hash = xxhash64(*([sample_on] if sample_on else df.columns))
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), salt_buckets - 1))
    )
    salted_df = df.withColumn("_salt", pmod(row_hash, salt_buckets))
    return salted_df.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")
