"""Queries that validate, split and publish the saved feature dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlewick.operators import scaling, splitting
from candlewick.operators.messages import decode_features
from candlewick.operators.running_stats import group_in_arrival_order
from candlewick.plans import publish
from candlewick.queries.market_data import load, location
from candlewick.schemas import SCALED_FEATURES
from candlewick.sources import feature_dataset
from candlewick.sources.outputs import VersionedOutput, save_table
from candlewick.sources.topics import open_topic
from candlewick.storage import scratch_folder


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved feature dataset."""
    return load(spark, data_dir, "feature_rows")


def feature_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dataset to CSV and read it back."""
    with VersionedOutput(spark, scratch_folder(spark, "csv")).replace() as version:
        path = version.path(feature_dataset.DATASET)
        feature_dataset.write_feature_csv(feature_rows(spark, data_dir), path)
    return feature_dataset.read_feature_csv(spark, path)


def first_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50,000 rows in publish order, as used for a trial run."""
    return publish.first_rows(feature_rows(spark, data_dir))


def scaled_column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scaled column's range and its count of values outside [0, 1]."""
    return scaling.check_unit_range(feature_rows(spark, data_dir))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the model inputs, partitioned by train/test split."""
    inputs = splitting.time_split(feature_rows(spark, data_dir)).labelled()
    return save_table(
        inputs, scratch_folder(spark, "split"), "inputs", partition_by=["split"]
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and date range of the training and test sets."""
    return splitting.time_split(feature_rows(spark, data_dir)).summary()


def approx_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cutoff date that splits recent rows roughly 80/20 on a trading day boundary."""
    return splitting.find_split_date(feature_rows(spark, data_dir))


def scale_with_training_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale both splits with ranges fitted on the training set to avoid data leakage."""
    split = splitting.time_split(feature_rows(spark, data_dir))
    with VersionedOutput(spark, scratch_folder(spark, "scaler")).replace() as version:
        version.write(feature_dataset.RANGES, scaling.fit_ranges(split.train))
    inputs = split.labelled().select("row_id", "split", *SCALED_FEATURES)
    return feature_dataset.load_scaler(version).apply(
        inputs if split.n_train else inputs.limit(0)
    )


def publish_feature_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dataset and return the stored messages with a per-ticker row number."""
    topic_path = scratch_folder(spark, "topic")
    publish.publish_feature_messages(
        spark, location(data_dir, "feature_rows"), topic_path
    )
    columns = ("ticker", "date", "adj_close", "volume", "target")
    decoded = decode_features(open_topic(spark, topic_path).read(), columns)
    return (
        group_in_arrival_order(decoded)
        .numbered(decoded)
        .withColumn("target", col("target").cast("int"))
        .select("ticker", "place", *columns[1:], "payload")
    )
