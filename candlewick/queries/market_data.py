"""Table schemas and loaders for a market data directory. Tables are stored as `<name>.parquet`."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators.forest import NoTrainingRowsError
from candlewick.schemas import BAR_UPDATE, MESSAGE, NUMBERED_FEATURE_ROW, RAW_BAR
from candlewick.sources.downloads import PACKED_FILE
from candlewick.sources.tables import empty_table

Query = Callable[[SparkSession, str], DataFrame]

TABLES = {
    "price_files": PACKED_FILE,
    "daily_bars": RAW_BAR,
    "bar_updates": BAR_UPDATE,
    "feature_rows": NUMBERED_FEATURE_ROW,
    "feature_messages": MESSAGE,
    "prediction_messages": MESSAGE,
}


def location(data_dir: str, table: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from `data_dir` with its declared schema."""
    return spark.read.schema(TABLES[table]).parquet(location(data_dir, table))


def empty_without_training_rows(schema: str) -> Callable[[Query], Query]:
    """Decorate a query to return an empty DataFrame with `schema` if there is no training data."""

    def decorator(query: Query) -> Query:
        @functools.wraps(query)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except NoTrainingRowsError:
                return empty_table(spark, schema)

        return wrapper

    return decorator
