"""Builders for small market test tables. All tickers, prices and corrupt messages are synthetic."""

import datetime
import json
import math
import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlewick.operators.forest import ForestSettings
from candlewick.queries.market_data import TABLES
from candlewick.schemas import (
    FEATURE_NAMES,
    PRICE_COLUMNS,
    PRICE_FILE_NAMES,
    SCALED_FEATURES,
)

SMALL_FOREST = ForestSettings(trees=5, max_depth=3, min_leaf=5)

EDGE_CASE_TICKERS = ("A", "a", "A ", " A", "Ž+B#%20", 'Q,"R"', "😀", "\uffee", "")

_BAR_FAULTS = (
    {"open": None},
    {"high": math.nan},
    {"close": math.inf},
    {"adj_close": -3.0},
    {"open": 0.0},
    {"volume": 0.5},
    {"volume": 100.75},
    {"volume": 9e9},
    {"low": 9999.0},
    {"open": 9999.0},
    {"open": 9999.0, "close": 0.01},
    {"date": None},
    {"date": "2013-02-30"},
    {"date": "2020-1-2"},
    {"date": "2020-01-02T00:00:00"},
    {"date": ""},
)

CORRUPT_PAYLOADS = (
    None,
    "",
    "42",
    "[]",
    '[{"ticker": "A"}]',
    '{"ticker": "A',
    '{"ticker": "A"} x',
)


def table(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from dictionaries. Missing keys become nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    )


def write_folder(folder: Path, **tables: list[dict]) -> str:
    """Write all market tables to `folder` as Parquet. Unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def write_files(folder: Path, files: Iterable[Mapping]) -> None:
    """Write each row's `content` to its `path` under `folder`."""
    for file in files:
        target = folder / file["path"]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(file["content"].encode())


def make_kafka_record(
    partition: int, offset: int, payload: str, source_seq: int | None = None
) -> dict:
    """Build a Kafka source record with an optional `source_seq` header."""
    headers = (
        []
        if source_seq is None
        else [{"key": "source_seq", "value": b"%d" % source_seq}]
    )
    return {
        "partition": partition,
        "offset": offset,
        "value": payload.encode(),
        "headers": headers,
    }


def day(offset: int) -> datetime.date:
    """Return the date `offset` days after 2019-12-01. Offset 31 crosses the year boundary."""
    return datetime.date(2019, 12, 1) + datetime.timedelta(offset)


def make_bar(ticker: str = "A", on: int = 0, price: float = 11.0, **overrides) -> dict:
    """Build a valid raw bar around `price` for day offset `on`, then apply field overrides."""
    prices = {
        **dict.fromkeys(PRICE_COLUMNS, price),
        "high": price + 1,
        "low": price / 2,
    }
    return {
        "ticker": ticker,
        "date": str(day(on)),
        **prices,
        "volume": 100.0,
        **overrides,
    }


def make_feature_row(
    row_id: int, ticker: str, date: datetime.date, rng: random.Random
) -> dict:
    """Build a scaled feature row labeled opposite to the last price change, with 10% label noise."""
    values = {name: rng.random() for name in SCALED_FEATURES}
    target = int((values["price_change"] < 0.5) != (rng.random() < 0.1))
    date_fields = {"date": date, "day_of_week": date.weekday(), "month": date.month}
    return {
        "row_id": row_id,
        "ticker": ticker,
        "target": target,
        **values,
        **date_fields,
    }


def make_feature_payload(row: Mapping, **overrides) -> str:
    """Serialize a feature row as a JSON message payload, with optional field overrides."""
    fields = {**row, "date": f"{row['date']} 00:00:00", **overrides}
    return json.dumps({key: fields[name] for name, key in FEATURE_NAMES.items()})


def make_messages(payloads: Iterable[str | None]) -> list[dict]:
    """Wrap payloads in messages with non-contiguous sequence numbers."""
    return [
        {"seq": 3 * i - 7, "payload": payload} for i, payload in enumerate(payloads)
    ]


def _random_bar(ticker: str, on: int, rng: random.Random) -> dict:
    price = round(rng.uniform(5, 50), 2)
    return make_bar(
        ticker, on, price, open=price - rng.choice((0, 1)), volume=rng.randint(1, 500)
    )


def _inject_bar_faults(bars: list[dict], rng: random.Random) -> list[dict]:
    faulty = [{**rng.choice(bars), **fault} for fault in _BAR_FAULTS]
    originals = rng.sample(bars, 4)
    timestamped = [{**b, "date": f"{b['date']} 09:30:00"} for b in originals[:2]]
    fractional = [{**b, "volume": b["volume"] + 0.25} for b in originals[2:]]
    rows = [*bars, *faulty * 3, *timestamped, *fractional, *originals, *[bars[0]] * 30]
    return rng.sample(rows, len(rows))


def format_price_file(
    bars: list[dict], columns: Iterable[str] = PRICE_FILE_NAMES, line_sep: str = "\n"
) -> str:
    """Format raw bars as the contents of a price CSV file."""
    header = [PRICE_FILE_NAMES.get(column, column) for column in columns]
    lines = [["null" if b.get(c) is None else str(b[c]) for c in columns] for b in bars]
    return "".join(",".join(fields) + line_sep for fields in [header, *lines])


def _random_price_files(rng: random.Random) -> list[dict]:
    def make_history() -> list[dict]:
        return _inject_bar_faults(
            [_random_bar("", offset, rng) for offset in range(45)], rng
        )

    default_columns = list(PRICE_FILE_NAMES)
    files = {
        "BRK.B.csv": format_price_file(make_history(), default_columns)
        + "\n\n2020-03-01,1.5,2",
        "A#B C.csv": "\ufeff"
        + format_price_file(make_history(), default_columns[::-1], "\r\n"),
        "Ž+B%20 .csv": "\r\n"
        + format_price_file(make_history(), [*default_columns, "Dividends"]),
        "[x]{y}.csv.csv": format_price_file(make_history(), default_columns) * 2,
        "NOADJ.csv": format_price_file(
            make_history(), [c for c in default_columns if c != "adj_close"]
        ),
        "TWICE.csv": format_price_file(make_history(), [*default_columns, "date"]),
        "EMPTY.csv": "",
        "BLANK.csv": "\ufeff\r\n\n",
        "HEADER.csv": format_price_file([], default_columns),
        **dict.fromkeys(
            [
                ".HIDDEN.csv",
                "UPPER.CSV",
                "OLD.csv.bak",
                "archive/OLD.csv",
                "year=2020/OLD.csv",
            ],
            format_price_file(make_history(), default_columns),
        ),
    }
    return [{"path": path, "content": content} for path, content in files.items()]


def _inject_delivery_faults(payloads: list[str], rng: random.Random) -> list[dict]:
    redelivered = map(json.loads, payloads[:9])
    reserialized = [
        json.dumps(fields, sort_keys=True, ensure_ascii=False) for fields in redelivered
    ]
    all_payloads = [
        *payloads,
        *reserialized,
        *[payloads[0]] * 20,
        *CORRUPT_PAYLOADS,
        "{}",
    ]
    messages = make_messages(rng.sample(all_payloads, len(all_payloads)))
    return rng.sample(messages, len(messages))


def _make_prediction_payload(
    ticker: str | None, on: int, rng: random.Random, **overrides
) -> str:
    prediction = rng.randint(0, 1)
    fields = {
        "ticker": ticker,
        "date": f"{day(on)} 00:00:00",
        "adj_close": rng.random(),
        "volume": rng.random(),
        "prediction": prediction,
        "signal": ("DOWN", "UP")[prediction],
        "probability": rng.choice((0.5, 0.55, 0.7, 1, round(rng.uniform(0.5, 1), 4))),
    }
    return json.dumps({**fields, **overrides})


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all six tables with skew: ticker HOT has over a third of the rows, many on one date."""
    rng = random.Random(7)
    hot_days = [("HOT", 30)] * 90 + [("HOT", rng.randrange(60)) for _ in range(150)]
    ticker_days = hot_days + [
        (t, offset) for t in EDGE_CASE_TICKERS for offset in rng.sample(range(60), 30)
    ]
    bars = [_random_bar(ticker, offset, rng) for ticker, offset in ticker_days]
    bars += [make_bar("FLAT", offset, 0.1) for offset in range(30)] + [
        make_bar("SHORT", offset) for offset in range(19)
    ]

    updated_tickers = ("HOT", "HOT", "A", "SHORT")
    update_keys = [("HOT", 30)] + [
        (t, rng.randrange(25, 75)) for t in updated_tickers for _ in range(20)
    ]
    updates = _inject_bar_faults(
        [_random_bar(t, offset, rng) for t, offset in update_keys], rng
    )
    updates += [_random_bar("NEW", offset, rng) for offset in range(25)]

    rows = [
        make_feature_row(5 * i, t, day(offset), rng)
        for i, (t, offset) in enumerate(ticker_days)
    ]
    rows += [
        {**rows[0], "row_id": 1},
        make_feature_row(2, "OLD", datetime.date(2009, 12, 31), rng),
    ]

    edge_cases = [
        {"adj_close": v} for v in (None, math.nan, math.inf, "n/a", "0.5", True, [1])
    ]
    edge_cases += [{"volume": None}, {"date": "NaT"}, {"date": None}, {"ticker": None}]
    features = [make_feature_payload(row) for row in rows]
    features += [
        make_feature_payload(rows[i], **overrides)
        for i in (0, 300)
        for overrides in edge_cases
    ]
    features += [
        make_feature_payload(rows[1], month=3.0, target=target)
        for target in (None, 2, 1.0)
    ]
    features += [
        make_feature_payload(row, ticker="FLAT", adj_close=0.1) for row in rows[:15]
    ]
    features += [
        make_feature_payload(row, ticker="ZERO", adj_close=0, volume=None)
        for row in rows[:7]
    ]

    edge_cases = edge_cases[:-1] + [
        {"signal": "up"},
        {"signal": None},
        {"probability": None},
    ]
    edge_cases += [{"prediction": 1.0}, {"prediction": 2}, {"probability": 0.25}]
    edge_cases += [{"date": "0021-03-04"}]
    predictions = [
        _make_prediction_payload(t, offset, rng)
        for t, offset in [*ticker_days, (None, 3), ("NEW", 3)]
    ]
    predictions += [
        _make_prediction_payload("HOT", 31, rng, **overrides)
        for overrides in edge_cases
    ]
    return {
        "daily_bars": _inject_bar_faults(bars, rng),
        "bar_updates": [
            {"update_id": 2 * i, **update} for i, update in enumerate(updates)
        ],
        "price_files": _random_price_files(rng),
        "feature_rows": rng.sample(rows, len(rows)),
        "feature_messages": _inject_delivery_faults(features, rng),
        "prediction_messages": _inject_delivery_faults(predictions, rng),
    }
