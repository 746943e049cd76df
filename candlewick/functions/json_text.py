"""Strict JSON object parsing on top of Spark's permissive parser.

`from_json` reports a type mismatch the same way as a syntax error, and it ignores anything after
the first value. Consumers need the opposite in both cases: one invalid field should leave the
others usable, while trailing content means the message is malformed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    md5,
    octet_length,
    struct,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

_CORRUPT_RECORD_COLUMN = "_complaint"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}


def to_json_object(*fields: Column) -> Column:
    """Serialize the given fields to a JSON object, preserving their order and including nulls."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def _ends_at_only_closing_brace(text: Column) -> Column:
    all_but_last_byte = substr(text.cast("binary"), lit(1), octet_length(text) - 1)
    return text.endswith("}") & ~all_but_last_byte.cast("string").contains("}")


def _is_single_json_object(text: Column) -> Column:
    """Check that the text is exactly one JSON object.

    The text is parsed inside an array, followed by a sentinel that must be the only other element.
    The sentinel is the text's own hash, so the input cannot forge it.
    """
    sentinel = md5(text)
    wrapped = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    trailing = F.slice(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 2, 2)
    return text.rlike(r"\A\s*\{") & text.contains("}") & (trailing == array(sentinel))


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse text into a struct using the schema; return null unless it is exactly one JSON object.

    Missing fields and type mismatches become null. Nearly all records parse without errors and end
    at their only closing brace; only the remaining records are parsed a second time.
    """
    parse_schema = StructType(
        [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    options = {
        **_STRICT_JSON_OPTIONS,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }

    def null_if_malformed(parsed: Column) -> Column:
        passes_fast_check = parsed[
            _CORRUPT_RECORD_COLUMN
        ].isNull() & _ends_at_only_closing_brace(text)
        return when(passes_fast_check | _is_single_json_object(text), parsed)

    return transform(array(from_json(text, parse_schema, options)), null_if_malformed)[
        0
    ]
