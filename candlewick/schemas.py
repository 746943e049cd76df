"""Schemas shared between jobs, and their CSV and JSON field name mappings."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Price bars: one row per ticker and trading day.
PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
BAR_VALUES = (*PRICE_COLUMNS, "volume")
BAR_COLUMNS = ("ticker", "date", *BAR_VALUES)

# Sort order within a ticker. The value columns break ties between bars with the same date.
BAR_ORDER = ("date", *BAR_VALUES)

# Maps column names to the CSV headers in downloaded price files.
PRICE_FILE_NAMES = {
    "date": "Date",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
}

RAW_BAR = make_schema(ticker=TEXT, date=TEXT, **dict.fromkeys(BAR_VALUES, DOUBLE))
CLEAN_BAR = make_schema(
    ticker=TEXT, date=DATE, **dict.fromkeys(PRICE_COLUMNS, DOUBLE), volume=LONG
)
BAR_UPDATE = StructType([StructField("update_id", LONG), *RAW_BAR])
REJECTED_UPDATE = StructType([*BAR_UPDATE, StructField("reason", TEXT)])

# Model inputs, in feature vector order.
SCALED_FEATURES = (
    "adj_close",
    "volume",
    "volatility",
    "ma5_ratio",
    "ma20_ratio",
    "ma_cross",
    "price_change",
)
MODEL_FEATURES = (*SCALED_FEATURES, "day_of_week", "month")

# Maps column names to the feature dataset's CSV headers, also used as feature message JSON keys.
FEATURE_NAMES = {
    "date": "Date",
    "adj_close": "Adj Close",
    "volume": "Volume",
    "ticker": "ticker",
    "target": "target",
    "volatility": "volatility",
    "ma5_ratio": "MA5_ratio",
    "ma20_ratio": "MA20_ratio",
    "ma_cross": "MA_cross",
    "price_change": "price_change",
    "day_of_week": "day_of_week",
    "month": "month",
}
FEATURE_COLUMNS = tuple(FEATURE_NAMES)

FEATURE_ROW = make_schema(
    date=DATE,
    adj_close=DOUBLE,
    volume=DOUBLE,
    ticker=TEXT,
    target=INT,
    volatility=DOUBLE,
    ma5_ratio=DOUBLE,
    ma20_ratio=DOUBLE,
    ma_cross=DOUBLE,
    price_change=DOUBLE,
    day_of_week=INT,
    month=INT,
)
NUMBERED_FEATURE_ROW = StructType([StructField("row_id", LONG), *FEATURE_ROW])
UNSCALED_FEATURE_ROW = StructType(
    [CLEAN_BAR["volume"] if field.name == "volume" else field for field in FEATURE_ROW]
)

# Message envelope for all topics: the arrival sequence number and the JSON payload.
MESSAGE = make_schema(seq=LONG, payload=TEXT)

# Payloads. JSON has one numeric type and no date type, so incoming fields are doubles or strings.
FEATURE_PAYLOAD = make_schema(
    **{name: TEXT if name in ("date", "ticker") else DOUBLE for name in FEATURE_COLUMNS}
)
PREDICTION_PAYLOAD = make_schema(
    ticker=TEXT,
    date=TEXT,
    adj_close=DOUBLE,
    volume=DOUBLE,
    prediction=DOUBLE,
    signal=TEXT,
    probability=DOUBLE,
)
STATISTICS_PAYLOAD = make_schema(
    ticker=TEXT,
    date=TEXT,
    avg_price=DOUBLE,
    min_price=DOUBLE,
    max_price=DOUBLE,
    avg_volume=DOUBLE,
    trend=DOUBLE,
    trend_label=TEXT,
    data_points=LONG,
)
