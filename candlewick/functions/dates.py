"""Parsing and formatting of trading dates in files and messages."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring, when

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"


def parse_date_prefix(text: Column) -> Column:
    """Parse a string that `parse_date` is known to accept, without revalidating its format."""
    return substring(text, 1, 10).try_cast("date")


def parse_date(text: Column) -> Column:
    """Parse exactly `yyyy-MM-dd` or `yyyy-MM-dd HH:mm:ss` as a date; otherwise return null."""
    return when(text.rlike(_DATE_PATTERN), parse_date_prefix(text))


def format_date(day: Column) -> Column:
    """Format a date as `yyyy-MM-dd 00:00:00` for messages, regardless of the session time zone."""
    return concat(day.cast("string"), lit(" 00:00:00"))
