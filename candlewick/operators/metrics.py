"""Evaluation metrics for binary classification."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, greatest

from candlewick.functions.numbers import ratio_or_zero
from candlewick.operators.reshape import aggregate_to_rows

_SCORES = ("precision", "recall", "f1")


def count_correct(label_col: str) -> Column:
    """Return an aggregate that counts the rows where `prediction` equals the true label."""
    return count_if(col("prediction") == col(label_col))


def accuracy(label_col: str) -> Column:
    """Return an aggregate for the fraction of correct predictions, or 0 for empty input."""
    return ratio_or_zero(count_correct(label_col), count("*"))


def majority_share(label_col: str) -> Column:
    """Return an aggregate for the baseline accuracy of always predicting the majority class."""
    n_majority = greatest(count_if(col(label_col) == 0), count_if(col(label_col) == 1))
    return ratio_or_zero(n_majority, count("*"))


def _class_metrics(label_col: str, label: int) -> dict[str, Column]:
    is_predicted = col("prediction") == label
    is_actual = col(label_col) == label
    tp, n_predicted, support = map(
        count_if, (is_predicted & is_actual, is_predicted, is_actual)
    )
    return {
        "precision": ratio_or_zero(tp, n_predicted),
        "recall": ratio_or_zero(tp, support),
        "f1": ratio_or_zero(2 * tp, n_predicted + support),
        "support": support,
    }


def classification_report(
    predictions: DataFrame, label_col: str = "target"
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, with `macro` and `weighted` averages.

    Every row also includes the overall accuracy. Undefined metrics are reported as 0.
    """
    down = _class_metrics(label_col, 0)
    up = _class_metrics(label_col, 1)
    total = down["support"] + up["support"]
    macro = {name: (down[name] + up[name]) / 2 for name in _SCORES}
    weighted = {
        name: ratio_or_zero(
            down[name] * down["support"] + up[name] * up["support"], total
        )
        for name in _SCORES
    }
    report = {
        "0": down,
        "1": up,
        "macro": {**macro, "support": total},
        "weighted": {**weighted, "support": total},
    }
    overall = accuracy(label_col)
    return aggregate_to_rows(
        predictions,
        [{"label": label, **row, "accuracy": overall} for label, row in report.items()],
    )
