"""Compare tables as multisets of rows, with tolerance for floating-point summation order."""

from collections.abc import Mapping

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlewick.queries import sql
from candlewick.queries.market_data import TABLES, location

# Decimal places of the rounded output columns. Ties may round in either direction.
ROUNDED_COLUMNS = {
    "avg_price": 6,
    "min_price": 6,
    "max_price": 6,
    "avg_volume": 2,
    "trend": 4,
}

_MAX_SHARE_OF_TIES = 0.01


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a market data directory."""
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(location(data_dir, table)).create_view(table)
        return conn.sql(statement).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query against a market data directory."""
    return run_sql(sql.load_sql_definition(name), data_dir)


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by floats rounded to a precision both engines agree on."""
    exact_keys = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_keys = [
        pa.array(np.round(column.to_numpy() * np.pi, 7) + 0.0)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    key_names = [str(i) for i in range(table.num_columns)]
    sort_keys = pa.table(
        [*exact_keys, *rounded_keys, np.arange(table.num_rows)], [*key_names, "row"]
    )
    return table.take(
        sort_keys.sort_by([(name, "ascending") for name in key_names])["row"]
    )


def assert_same_table(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    decimal_places: Mapping[str, int] = ROUNDED_COLUMNS,
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if not pa.types.is_floating(actual_col.type):
            assert (
                actual_col.equals(expected_col)
                or actual_col.to_pylist() == expected_col.to_pylist()
            ), name
            continue
        assert actual_col.is_null().equals(expected_col.is_null()), name
        actual_col = actual_col.drop_null().to_numpy()
        expected_col = expected_col.drop_null().to_numpy()
        mismatches = ~np.isclose(
            actual_col, expected_col, rtol=1e-11, atol=1e-11, equal_nan=True
        )
        if name in decimal_places and mismatches.sum() <= _MAX_SHARE_OF_TIES * len(
            mismatches
        ):
            mismatches &= ~np.isclose(
                abs(actual_col - expected_col), 10.0 ** -decimal_places[name]
            )
        assert not mismatches.any(), (
            name,
            actual_col[mismatches][:5],
            expected_col[mismatches][:5],
        )
