"""Chronological train/test splits, so that test data never predates training data."""

import datetime
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date, when

from candlewick.operators.ranking import RankIndex, at_or_before
from candlewick.schemas import MODEL_FEATURES

# Earlier years reflect a different market regime and are excluded from training.
TRAINING_START = datetime.date(2010, 1, 1)
TRAIN_SHARE = Fraction(4, 5)

TIME_ORDER = ("date", "ticker", "row_id")


def filter_since(df: DataFrame, start: datetime.date = TRAINING_START) -> DataFrame:
    """Return the rows dated on or after `start`."""
    return df.filter(col("date") >= lit(start))


class Timeline:
    """Chronological index of feature rows since `start`, for splitting at exact row positions.

    Each split compares rows against the sort key of the boundary row, so the table is neither
    sorted nor shuffled. Rows with the same date may fall on both sides of a boundary.
    """

    def __init__(self, features: DataFrame, start: datetime.date = TRAINING_START):
        self.rows = filter_since(features, start)
        self._index = RankIndex(self.rows, TIME_ORDER, block=unix_date("date"))
        self.n_rows = self._index.n_rows

    def among_first(self, *counts: int) -> list[Column]:
        """For each count, build a predicate that selects the earliest `count` rows."""
        boundary_keys = self._index.keys_at([count for count in counts if count])
        return [
            at_or_before(boundary_keys[count]) if count else lit(False)
            for count in counts
        ]


@dataclass(frozen=True)
class TimeSplit:
    """A chronological split into an earlier training set and a later test set."""

    rows: DataFrame
    is_train: Column
    n_train: int
    n_test: int

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.filter(self.is_train)

    @property
    def test(self) -> DataFrame:
        """The test set."""
        return self.rows.filter(~self.is_train)

    def labelled(self) -> DataFrame:
        """Return the model inputs for all rows, with `split` set to `train` or `test`."""
        split = when(self.is_train, "train").otherwise("test").alias("split")
        return self.rows.select(
            "row_id", split, "ticker", "date", *MODEL_FEATURES, "target"
        )

    def summary(self) -> DataFrame:
        """Return the size and date range of each non-empty split."""
        return (
            self.labelled()
            .groupBy("split")
            .agg(
                F.count("*").alias("n_rows"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
                lit(len(MODEL_FEATURES)).alias("n_features"),
            )
        )


def time_split(
    features: DataFrame,
    train_ratio: Fraction = TRAIN_SHARE,
    start: datetime.date = TRAINING_START,
) -> TimeSplit:
    """Split rows since `start` chronologically by `train_ratio`, rounding the train size down."""
    timeline = Timeline(features, start)
    n_train = int(timeline.n_rows * train_ratio)
    (is_train,) = timeline.among_first(n_train)
    return TimeSplit(timeline.rows, is_train, n_train, timeline.n_rows - n_train)


def validation_split(
    features: DataFrame,
    train_ratio: Fraction = TRAIN_SHARE,
    start: datetime.date = TRAINING_START,
) -> TimeSplit:
    """Split the `time_split` training set again, so that test data never leaks into tuning."""
    timeline = Timeline(features, start)
    n_train = int(timeline.n_rows * train_ratio)
    n_fit = int(n_train * train_ratio)
    is_train, is_fit = timeline.among_first(n_train, n_fit)
    return TimeSplit(timeline.rows.filter(is_train), is_fit, n_fit, n_train - n_fit)


def walk_forward_splits(
    features: DataFrame, n_blocks: int = 5, start: datetime.date = TRAINING_START
) -> list[TimeSplit]:
    """Build expanding-window splits from chronological blocks of equal row count.

    Each split tests on one block and trains on all preceding blocks.
    """
    timeline = Timeline(features, start)
    if timeline.n_rows < n_blocks:
        return []
    ends = [block * timeline.n_rows // n_blocks for block in range(1, n_blocks + 1)]
    filters = timeline.among_first(*ends)
    return [
        TimeSplit(
            timeline.rows.filter(filters[i + 1]),
            filters[i],
            ends[i],
            ends[i + 1] - ends[i],
        )
        for i in range(n_blocks - 1)
    ]


def find_split_date(
    features: DataFrame,
    train_ratio: Fraction = TRAIN_SHARE,
    start: datetime.date = TRAINING_START,
) -> DataFrame:
    """Find the date on which `train_ratio` of the rows is reached, to split on a date boundary.

    `n_train` counts the rows before that date and `n_test` those on or after it. The unpartitioned
    windows process only one row per calendar day.
    """
    date_window = Window.orderBy("date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_rows = col("n_rows")
    n_cumulative = col("n_through")
    n_before = n_cumulative - col("count")
    return (
        filter_since(features, start)
        .groupBy("date")
        .count()
        .withColumn("n_through", F.sum("count").over(date_window))
        .withColumn("n_rows", F.sum("count").over(full_window))
        .filter(
            n_cumulative * train_ratio.denominator >= n_rows * train_ratio.numerator
        )
        .orderBy("date")
        .limit(1)
        .select(
            "n_rows",
            col("date").alias("split_date"),
            n_before.alias("n_train"),
            (n_rows - n_before).alias("n_test"),
        )
    )
