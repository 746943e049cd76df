"""Single-pass Pearson correlations between sets of non-null columns."""

from collections.abc import Sequence
from itertools import product, zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    desc_nulls_last,
    explode,
    get,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    when,
    year,
)

from candlewick.functions.columns import named_struct
from candlewick.operators.ranking import top_k
from candlewick.schemas import BAR_VALUES, MODEL_FEATURES

# A column is considered redundant with another at or above this correlation.
REDUNDANCY_THRESHOLD = 0.99


def _balance_column_pairs(
    left_cols: Sequence[str], right_cols: Sequence[str]
) -> dict[str, list[str]]:
    """Assign each unordered pair once, to whichever of its columns has fewer pairs so far."""
    partners: dict[str, list[str]] = {name: [] for name in (*left_cols, *right_cols)}
    for a, b in product(left_cols, right_cols):
        if a != b and a not in partners[b] and b not in partners[a]:
            owner, partner = sorted((a, b), key=lambda name: len(partners[name]))
            partners[owner].append(partner)
    return partners


def correlations(
    df: DataFrame,
    left_cols: Sequence[str],
    right_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `n_rows` and the `corr` of each left `col_a` with each right `col_b`, per group.

    A correlation with a constant column is null. Constant columns are detected by comparing min and
    max, because a merged variance is rarely exactly zero. Each column is aggregated as its own
    group, since a single aggregate over all pairs is too wide for Spark's code generation.
    """
    partners = _balance_column_pairs(left_cols, right_cols)
    value = col("value")
    partner_fields = [
        f"partner_{i}" for i in range(max(1, *map(len, partners.values())))
    ]
    column_structs = [
        named_struct(
            column_name=name,
            **{
                field: (col(column) if column else lit(None)).cast("double")
                for field, column in zip_longest(
                    ["value", *partner_fields], [name, *partner_cols]
                )
            },
        )
        for name, partner_cols in partners.items()
    ]
    moments = struct(
        when(F.min(value) < F.max(value), stddev_pop(value)).alias("spread"),
        array(*[covar_pop(value, col(field)) for field in partner_fields]).alias(
            "covariances"
        ),
    )
    partner_map = map_from_arrays(lit(list(partners)), lit(list(partners.values())))

    def get_covariance(owner: str, partner: str) -> Column:
        position = array_position(partner_map[col(owner)], col(partner)).cast("int")
        return get(try_element_at("moments", col(owner))["covariances"], position - 1)

    stddev_a, stddev_b = (
        try_element_at("moments", col(side))["spread"] for side in ("col_a", "col_b")
    )
    covariance = coalesce(
        get_covariance("col_a", "col_b"), get_covariance("col_b", "col_a")
    )
    corr = try_divide(covariance, stddev_a * stddev_b)
    self_corr = when((col("col_a") == col("col_b")) & (stddev_a > 0), 1.0)
    return (
        df.select(*by, inline(array(*column_structs)))
        .groupBy(*by, "column_name")
        .agg(count("*").alias("n_rows"), moments.alias("moments"))
        .groupBy(*by)
        .agg(
            coalesce(F.max("n_rows"), lit(0)).alias("n_rows"),
            map_from_entries(collect_list(struct("column_name", "moments"))).alias(
                "moments"
            ),
        )
        .withColumn("col_a", explode(lit(list(left_cols))))
        .withColumn("col_b", explode(lit(list(right_cols))))
        .select(
            *by, "n_rows", "col_a", "col_b", self_corr.otherwise(corr).alias("corr")
        )
    )


def correlation_matrix(
    features_df: DataFrame, columns: Sequence[str] = (*MODEL_FEATURES, "target")
) -> DataFrame:
    """Compute the correlation of every ordered pair of columns, pooled across tickers."""
    return correlations(features_df, columns, columns).drop("n_rows")


def rank_by_target(corr_df: DataFrame) -> DataFrame:
    """Rank the features in a correlation table by absolute correlation with the target."""
    target_corr_df = corr_df.filter(
        (col("col_b") == "target") & (col("col_a") != "target")
    )
    abs_corr_desc = desc_nulls_last(F.abs("corr"))
    ranked_df = top_k(target_corr_df, len(MODEL_FEATURES), abs_corr_desc, "col_a")
    return ranked_df.select(col("col_a").alias("feature"), "corr", "place")


def target_correlations(features_df: DataFrame) -> DataFrame:
    """Rank the model features by absolute correlation with next-day direction."""
    return rank_by_target(correlations(features_df, MODEL_FEATURES, ["target"]))


def target_correlations_by_year(features_df: DataFrame) -> DataFrame:
    """Compute each feature's correlation with next-day direction per calendar year."""
    with_year_df = features_df.withColumn("year", year("date"))
    yearly_corr_df = correlations(with_year_df, MODEL_FEATURES, ["target"], by=["year"])
    return yearly_corr_df.select(
        "year", col("col_a").alias("feature"), "n_rows", "corr"
    )


def raw_price_correlations(clean_df: DataFrame) -> DataFrame:
    """Correlate the other bar values with the adjusted close and flag redundant columns."""
    other_cols = [name for name in BAR_VALUES if name != "adj_close"]
    is_redundant = coalesce(col("corr") >= REDUNDANCY_THRESHOLD, lit(False))
    return correlations(clean_df, other_cols, ["adj_close"]).select(
        col("col_a").alias("column_name"), "corr", is_redundant.alias("redundant")
    )
