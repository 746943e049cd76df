"""Min-max scaling with separate fit and transform steps, so fitted ranges can be reused."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from candlewick.operators.reshape import aggregate_to_rows
from candlewick.schemas import SCALED_FEATURES


def _min_max_aggregates(feature: str) -> dict[str, object]:
    value = col(feature).cast("double")
    return {"feature": feature, "min_value": F.min(value), "max_value": F.max(value)}


def fit_ranges(df: DataFrame, features: Sequence[str] = SCALED_FEATURES) -> DataFrame:
    """Compute each feature's `min_value` and `max_value` across all tickers and dates."""
    return aggregate_to_rows(df, map(_min_max_aggregates, features))


def check_unit_range(
    scaled_df: DataFrame, features: Sequence[str] = SCALED_FEATURES
) -> DataFrame:
    """Return each scaled feature's range, with values outside [0, 1] counted in `n_outside`."""
    return aggregate_to_rows(
        scaled_df,
        [
            {
                **_min_max_aggregates(feature),
                "n_outside": count_if(~col(feature).between(0, 1)),
            }
            for feature in features
        ],
    )


@dataclass(frozen=True)
class Scaler:
    """Min-max scaler for batch and streaming DataFrames.

    Fitted ranges are held as literals, so scaling is a plain projection.
    """

    ranges: dict[str, tuple[float | None, float | None]]

    @classmethod
    def from_table(cls, ranges_df: DataFrame) -> "Scaler":
        """Build a scaler from the output of `fit_ranges`."""
        return cls(
            {row.feature: (row.min_value, row.max_value) for row in ranges_df.collect()}
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Scale each feature's fitted range to [0, 1], without clipping out-of-range values.

        A feature that was constant during fitting is only shifted, so the fitted value maps to 0.
        """
        return df.withColumns(
            {feature: self._scaled(feature) for feature in self.ranges}
        )

    def _scaled(self, feature: str) -> Column:
        min_value, max_value = self.ranges[feature]
        shifted = col(feature).cast("double") - lit(min_value)
        return shifted if min_value == max_value else shifted / (max_value - min_value)
