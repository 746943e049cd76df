"""Helpers for building columns from literals and other columns."""

import datetime
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit, struct


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with a logical AND."""
    return reduce(operator.and_, conditions)


def safe_lit(value: object) -> Column:
    """Create a literal like `lit`, but correctly handle very early dates from malformed input."""
    is_date = type(value) is datetime.date
    return lit(value.isoformat()).cast("date") if is_date else lit(value)


def named_struct(**fields: object) -> Column:
    """Build a struct from the given columns or literals."""
    return struct(*[safe_lit(value).alias(name) for name, value in fields.items()])
