"""Helpers for intermediate tables and skew-resistant joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from candlewick.session import session_settings
from candlewick.storage import materialize

BROADCAST_BYTES = 16 << 20

_NUM_SALTS = 64  # one bit per salt in a 64-bit mask
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Rows can be megabytes long, so the writer must check sizes after every row, not every hundred.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def materialize_to_scratch(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared scratch folder and clean up upstream shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label, _SMALL_ROW_GROUP_OPTIONS)


def doc_id() -> Column:
    """Return the document id cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Return the join and sort key for documents: id with nulls last, then text hash."""
    return struct(
        doc_id().isNull().alias("no_id"), doc_id(), xxhash64("text").alias("hash")
    )


def repartition_round_robin(df: DataFrame, id_col: str, n_ids: int) -> DataFrame:
    """Assign ids to partitions round-robin, since hash partitioning so few ids would cause skew."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(max(1, min(n_ids, n_partitions)), id_col)


def join_results(documents: DataFrame, results: DataFrame) -> tuple[DataFrame, str]:
    """Left-join results keyed by `doc` as a struct column, and also return its unique name."""
    prefix = "_" * max(map(len, documents.columns))
    join_key = f"{prefix}doc"
    result_col = f"{prefix}result"
    keyed_results = results.select(
        col("doc").alias(join_key), struct("*").dropFields("doc").alias(result_col)
    )
    keyed_docs = documents.withColumn(join_key, document_key())
    return (
        keyed_docs.join(keyed_results.hint("shuffle_hash"), join_key, "left").drop(
            join_key
        ),
        result_col,
    )


def broadcast_if_small(df: DataFrame, n_bytes: int, max_bytes: int) -> DataFrame:
    """Add a broadcast hint if the DataFrame's measured size is at most `max_bytes`."""
    return broadcast(df) if n_bytes <= max_bytes else df


def with_group_aggregates(
    df: DataFrame,
    key: str,
    *aggregates: Column,
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add per-key aggregates to each row, keeping only the keys that satisfy `having`.

    Unlike a window function, this does not need all of a key's rows in one task. Aggregates are
    partially computed before the shuffle, then joined back using a salt derived from `spread_by`.
    """
    salted = _with_salt(df, spread_by)
    per_key = salted.groupBy(key).agg(_salt_bitmask(), *aggregates)
    filtered = per_key if having is None else per_key.filter(having)
    return _join_by_salt(salted, filtered, key, "inner")


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting on `spread_by` to avoid skew."""
    salted = _with_salt(df, spread_by)
    per_key = salted.groupBy(key).agg(_salt_bitmask()).join(lookup, key)
    return _join_by_salt(salted, per_key, key, "left")


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    return df.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(_NUM_SALTS)).cast("int")
    )


def _salt_bitmask() -> Column:
    return bit_or(expr("shiftleft(1L, _salt)")).alias("_salts")


def _join_by_salt(
    salted: DataFrame, per_key: DataFrame, key: str, how: str
) -> DataFrame:
    """Join on key and salt, replicating rows only for the salts in use so rare keys stay cheap."""
    all_salts = sequence(lit(0), lit(_NUM_SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: bit_get("_salts", salt) == 1)
    replicated = per_key.withColumn("_salt", explode(used_salts))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt", "_salts")
