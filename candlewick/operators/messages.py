"""JSON message serialization and deserialization for stored topics and streams."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, from_json, inline, when
from pyspark.sql.types import StructField, StructType

from candlewick.functions.columns import all_of
from candlewick.functions.dates import format_date, parse_date
from candlewick.functions.json_text import parse_json_object, to_json_object
from candlewick.functions.numbers import finite_or_null
from candlewick.schemas import (
    DATE,
    DOUBLE,
    FEATURE_COLUMNS,
    FEATURE_NAMES,
    FEATURE_PAYLOAD,
    MODEL_FEATURES,
    PREDICTION_PAYLOAD,
)

PREDICTION_FIELDS = tuple(PREDICTION_PAYLOAD.names)


def encode_messages(
    df: DataFrame, fields: Sequence[str], json_keys: Mapping[str, str] | None = None
) -> DataFrame:
    """Serialize rows to messages with `seq`, the ticker as routing `key`, and a JSON `payload`.

    `json_keys` maps column names to JSON keys. Unmapped fields use their column name.
    """
    json_keys, schema = json_keys or {}, df.schema

    def encode_field(name: str) -> Column:
        value = format_date(col(name)) if schema[name].dataType == DATE else col(name)
        return value.alias(json_keys.get(name, name))

    payload = to_json_object(*map(encode_field, fields))
    return df.select("seq", col("ticker").alias("key"), payload.alias("payload"))


def decode_messages(
    messages: DataFrame, schema: StructType, json_keys: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse message payloads, adding a `corrupt` flag and one column per schema field.

    A payload that is not exactly one JSON object is corrupt, and all its fields are null.
    Otherwise, missing, mistyped or non-finite fields become null without affecting other fields.
    """
    key_by_name = {name: (json_keys or {}).get(name, name) for name in schema.names}
    json_schema = StructType(
        [StructField(key_by_name[f.name], f.dataType) for f in schema]
    )
    parsed = col("_parsed")

    def decode_field(field: StructField) -> Column:
        value = parsed[key_by_name[field.name]]
        return finite_or_null(value) if field.dataType == DOUBLE else value

    # Use a generator so the payload is parsed only once, however many filters read its fields.
    parsed_once = explode(array(parse_json_object(col("payload"), json_schema)))
    return (
        messages.withColumn("_parsed", parsed_once)
        .withColumns(
            {"corrupt": parsed.isNull(), **{f.name: decode_field(f) for f in schema}}
        )
        .drop("_parsed")
    )


def read_payloads(messages: DataFrame, schema: StructType) -> DataFrame:
    """Return `seq` and the payload fields of messages written by this library.

    Parsing fails fast on malformed payloads.
    """
    fields = from_json("payload", schema, {"mode": "FAILFAST"})
    return messages.select("seq", inline(array(fields)))


def encode_features(features: DataFrame) -> DataFrame:
    """Serialize feature rows, including the label, to messages. Requires a `seq` column."""
    return encode_messages(features, FEATURE_COLUMNS, FEATURE_NAMES)


def decode_features(
    messages: DataFrame, fields: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Add a `corrupt` flag and the requested fields to feature messages. Dates remain strings."""
    schema = StructType([FEATURE_PAYLOAD[name] for name in fields])
    return decode_messages(messages, schema, FEATURE_NAMES)


def has_features(features: Sequence[str] = MODEL_FEATURES) -> Column:
    """Check that all required model features of a decoded message are non-null."""
    return all_of(col(name).isNotNull() for name in features)


def has_ticker() -> Column:
    """Check that a decoded message has a non-null, non-empty ticker."""
    return col("ticker").isNotNull() & (col("ticker") != "")


def flag_predictions(messages: DataFrame) -> DataFrame:
    """Add a `corrupt` flag and the typed prediction fields to prediction messages."""
    prediction = col("prediction")
    return decode_messages(messages, PREDICTION_PAYLOAD).withColumns(
        {
            "date": parse_date(col("date")),
            "prediction": when(prediction == 0, 0).when(prediction == 1, 1),
        }
    )


def filter_valid_predictions(flagged: DataFrame) -> DataFrame:
    """Return the typed, non-corrupt rows from the output of `flag_predictions`."""
    return flagged.filter(~col("corrupt")).select("seq", *PREDICTION_FIELDS)


def decode_predictions(messages: DataFrame) -> DataFrame:
    """Deserialize prediction messages to typed rows, dropping corrupt messages."""
    return filter_valid_predictions(flag_predictions(messages))
