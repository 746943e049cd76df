"""Tests comparing column expressions with plain Python. All malformed inputs are synthetic."""

import csv
import datetime
import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from candlewick.functions.dates import format_date, parse_date
from candlewick.functions.json_text import parse_json_object
from candlewick.functions.numbers import is_finite, parse_number, fast_round
from candlewick.functions.signals import signal_label
from candlewick.schemas import DATE, DOUBLE, INT, TEXT, make_schema
from candlewick.session import session_settings
from tests.market import table


def evaluate(spark, expression, values, data_type=TEXT):
    df = table(
        spark, [{"value": value} for value in values], make_schema(value=data_type)
    )
    return [result for (result,) in df.select(expression(col("value"))).collect()]


def parse_a_and_t(text):
    return parse_json_object(text, make_schema(a=DOUBLE, t=TEXT))


def is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_parse_date_accepts_only_two_exact_formats(spark):
    valid = ["2020-02-29", "2020-02-29 00:00:00", "2020-02-29 23:59:59"]
    invalid = [
        "2021-02-29",
        "2020-2-29",
        " 2020-02-29",
        "2020-02-29\n",
        "2020-02-29T00:00:00",
        "2020",
    ]
    invalid += [
        "2020-02-29 24:00:00",
        "2020-02-29 00:00",
        "0000-01-01",
        "٢٠٢٠-02-29",
        "NaT",
        "",
        None,
    ]
    assert set(evaluate(spark, parse_date, valid)) == {datetime.date(2020, 2, 29)}
    assert set(evaluate(spark, parse_date, invalid)) == {None}


def test_format_date_uses_midnight_even_in_dst_gap(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        formatted = evaluate(spark, format_date, [datetime.date(2018, 11, 4)], DATE)
    assert formatted == ["2018-11-04 00:00:00"]


def test_parse_number_accepts_only_decimal_numbers(spark):
    valid = {"100": 100, "100.0": 100, "-.5": -0.5, "1e-3": 0.001, " 2. ": 2}
    assert evaluate(spark, parse_number, valid) == list(valid.values())
    assert set(
        evaluate(spark, parse_number, ["12f", "0x1p3", "NaN", "inf", "", "1.2.3"])
    ) == {None}


def test_is_finite_is_false_for_null_nan_and_infinity(spark):
    values = [0.0, -1e308, None, math.nan, math.inf, -math.inf]
    assert evaluate(spark, is_finite, values, DOUBLE) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_fast_round_matches_python_and_preserves_large_values(spark):
    values = [0.12345678, -2.00004999, 1 / 3, 1e305, 123456789012345.67]
    result = evaluate(spark, lambda value: fast_round(value, 4), values, DOUBLE)
    assert result == [round(value, 4) for value in values]


def test_signal_label_maps_only_class_one_to_up(spark):
    assert evaluate(spark, signal_label, [1, 0, 2, None], INT) == [
        "UP",
        "DOWN",
        "DOWN",
        "DOWN",
    ]


def test_invalid_json_field_does_not_affect_other_fields(spark):
    invalid_values = [
        '"n/a"',
        '"1.5"',
        "true",
        '[1, {"t": "inner"}]',
        '{"t": "inner"}',
        "null",
    ]
    parsed = evaluate(
        spark,
        parse_a_and_t,
        [f'{{"a": {v}, "t": "\\u017d}}"}}' for v in invalid_values],
    )
    assert {(row.a, row.t) for row in parsed} == {(None, "Ž}")}


def test_exactly_one_json_object_is_accepted(spark):
    texts = [
        "{}",
        ' {"a": 1}\n',
        '{"a": NaN}',
        '{"a": -Infinity}',
        '{"A": 1}',
        '{"x": {"y": []}}',
    ]
    texts += [
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        '{"a": 1},"z": 2',
        "{",
    ]
    texts += ["{'a': 1}", '{"a": 1,}', '{"a": 01}', '{"t": "a\tb"}']
    texts += ["[{}]", "null", '"{}"', " ", "}"]
    accepted = [parsed is not None for parsed in evaluate(spark, parse_a_and_t, texts)]
    assert dict(zip(texts, accepted)) == {text: is_object(text) for text in texts}


_VALID_JSON = '{"a": "n/a", "t": "x\\"}", "u": [1, {"v": null}], "w": 2.5e3}'
_INSERTIONS = st.text('{}[]",:\\ 1\n', max_size=3)
_EDITS = st.tuples(st.integers(0, len(_VALID_JSON)), st.integers(0, 9), _INSERTIONS)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(edits=st.lists(_EDITS, min_size=100, max_size=100))
def test_fuzzed_json_validation_matches_python(spark, edits):
    texts = [
        _VALID_JSON[:pos] + inserted + _VALID_JSON[pos + n_deleted :]
        for pos, n_deleted, inserted in edits
    ]
    accepted = [parsed is not None for parsed in evaluate(spark, parse_a_and_t, texts)]
    assert dict(zip(texts, accepted)) == {text: is_object(text) for text in texts}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_input_returns_null_regardless_of_ansi_mode(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        for parse in (parse_date, parse_number, parse_a_and_t):
            assert evaluate(spark, parse, ["2013-02-30"]) == [None]
