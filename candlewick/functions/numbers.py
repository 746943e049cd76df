"""Numeric expressions that treat null, NaN and infinity as missing values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when

# A plain cast would also accept Java literals such as `12f` and `0x1p3`.
_DECIMAL_PATTERN = r"\A\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*\z"


def is_finite(value: Column) -> Column:
    """Return true for finite values and false for null, NaN or infinity. Never returns null."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null."""
    return when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def fast_round(value: Column, decimals: int) -> Column:
    """Round to `decimals` places, avoiding the per-row decimal allocation of `round`."""
    scale = 10.0**decimals
    needs_rounding = F.abs(value) < 2.0**52 / scale
    return when(needs_rounding, rint(value * scale) / scale).otherwise(value)


def percent(part: Column, total: Column, decimals: int) -> Column:
    """Return `part` as a rounded percentage of `total`, or null if `total` is zero."""
    return fast_round(try_divide(part * 100.0, total), decimals)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the ratio is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
