"""Readers and writers for the prepared feature dataset used in training and publishing."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructField, StructType

from candlewick.execution import cached, run_concurrently
from candlewick.operators.scaling import Scaler
from candlewick.schemas import (
    FEATURE_NAMES,
    FEATURE_ROW,
    NUMBERED_FEATURE_ROW,
    SCALED_FEATURES,
)
from candlewick.sources.outputs import VersionedOutput, Version
from candlewick.storage import materialize

# Artifact names within a prepared dataset version.
DATASET = "dataset"
ROWS = "feature_rows"
RANGES = "ranges"

_CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A quoted ticker may span lines, so the files are not splittable and each must fit in one task.
_ROWS_PER_FILE = 1_000_000


def _sort_for_write(features: DataFrame) -> DataFrame:
    """Sort by ticker, date and values, so range partitioning can split a skewed (ticker, date)."""
    return features.orderBy("ticker", "date", *SCALED_FEATURES, "target")


def _write_csv(df: DataFrame, path: str) -> None:
    renamed_df = df.select(
        *[col(column).alias(name) for column, name in FEATURE_NAMES.items()]
    )
    renamed_df.write.options(**_CSV_FORMAT, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)


def _with_row_id(features: DataFrame) -> DataFrame:
    return features.select(monotonically_increasing_id().alias("row_id"), "*")


def write_feature_csv(features: DataFrame, path: str) -> None:
    """Write CSV files with headers, globally sorted by ticker and date in file name order."""
    _write_csv(_sort_for_write(features), path)


def write_feature_dataset(features: DataFrame, version: Version) -> DataFrame:
    """Sort once, write CSV for inspection and Parquet for downstream jobs, and return the table."""
    with cached(_sort_for_write(features)) as sorted_df:
        return run_concurrently(
            version.spark,
            lambda: version.write(ROWS, _with_row_id(sorted_df)),
            lambda: _write_csv(sorted_df, version.path(DATASET)),
        )[0]


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read feature CSV exactly as written, failing on a header mismatch or malformed record."""
    schema = StructType(
        [StructField(FEATURE_NAMES[f.name], f.dataType) for f in FEATURE_ROW]
    )
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    df = spark.read.schema(schema).options(**_CSV_FORMAT, **strict_options).csv(path)
    return df.toDF(*FEATURE_ROW.names).fillna({"ticker": ""})


class FeatureDataset(NamedTuple):
    """Scaled feature rows with a unique `row_id`, and their scaling ranges if available."""

    rows: DataFrame
    ranges: DataFrame | None = None


def open_feature_dataset(spark: SparkSession, location: str) -> FeatureDataset:
    """Open the feature dataset at `location`. Rows and ranges always come from the same run.

    The location is a `.parquet` table with row IDs, a `.csv` file or folder, or the output of
    `prepare_feature_dataset`. CSV is parsed once and materialized to keep its row IDs stable.
    """
    if version := _get_prepared_version(spark, location):
        return FeatureDataset(
            version.read(ROWS, NUMBERED_FEATURE_ROW), version.read(RANGES)
        )
    if location.rstrip("/").endswith(".parquet"):
        return FeatureDataset(spark.read.schema(NUMBERED_FEATURE_ROW).parquet(location))
    return FeatureDataset(
        materialize(_with_row_id(read_feature_csv(spark, location)), "dataset")
    )


def read_feature_dataset(spark: SparkSession, location: str) -> DataFrame:
    """Return only the feature rows from `open_feature_dataset`."""
    return open_feature_dataset(spark, location).rows


def _get_prepared_version(spark: SparkSession, location: str) -> Version | None:
    is_table = location.rstrip("/").endswith((".parquet", ".csv"))
    return None if is_table else VersionedOutput(spark, location).current()


def load_scaler(version: Version) -> Scaler:
    """Load a scaler from the ranges saved with a dataset or model version."""
    return Scaler.from_table(version.read(RANGES))
