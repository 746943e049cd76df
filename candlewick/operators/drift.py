"""Measure feature drift between incoming messages and the training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from candlewick.operators.messages import decode_features, has_features
from candlewick.operators.reshape import aggregate_to_rows
from candlewick.schemas import MODEL_FEATURES

_BASELINE_AGGREGATES = {"train_min": F.min, "train_max": F.max, "train_mean": avg}


def compute_training_baseline(
    train: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> list[Row]:
    """Return one row per feature with its minimum, maximum and mean in the training data."""
    aggregations = [
        {
            "feature": name,
            **{
                stat: agg(col(name).cast("double"))
                for stat, agg in _BASELINE_AGGREGATES.items()
            },
        }
        for name in features
    ]
    return aggregate_to_rows(train, aggregations).collect()


def feature_drift(messages: DataFrame, baseline: Sequence[Row]) -> DataFrame:
    """Return each feature's baseline, plus its mean and out-of-range count over scorable messages.

    Unscaled input puts nearly every value out of range. Supports stored topics and streams.
    """
    features = [row.feature for row in baseline]
    aggregations = []
    for row in baseline:
        stats = {stat: lit(row[stat]).cast("double") for stat in _BASELINE_AGGREGATES}
        value = col(row.feature)
        aggregations.append(
            {
                "feature": row.feature,
                **stats,
                "n_messages": count("*"),
                "stream_mean": avg(value),
                "n_outside": count_if(
                    ~value.between(stats["train_min"], stats["train_max"])
                ),
            }
        )
    scorable = decode_features(messages, features).filter(has_features(features))
    return aggregate_to_rows(scorable, aggregations)
