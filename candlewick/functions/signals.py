"""Direction labels shared by the model and the trend indicator."""

from pyspark.sql import Column
from pyspark.sql.functions import when

UP, DOWN = "UP", "DOWN"


def direction_label(is_rising: Column) -> Column:
    """Return `UP` if the condition is true and `DOWN` otherwise."""
    return when(is_rising, UP).otherwise(DOWN)


def signal_label(prediction: Column) -> Column:
    """Map a predicted class to its signal: `UP` for 1 and `DOWN` otherwise."""
    return direction_label(prediction == 1)
