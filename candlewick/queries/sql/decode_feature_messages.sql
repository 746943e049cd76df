WITH messages AS (SELECT * FROM feature_messages)
SELECT
    seq, corrupt, text['Date'] AS date, number['Adj Close'] AS adj_close,
    number['Volume'] AS volume, text['ticker'] AS ticker, number['target'] AS target,
    number['volatility'] AS volatility, number['MA5_ratio'] AS ma5_ratio,
    number['MA20_ratio'] AS ma20_ratio, number['MA_cross'] AS ma_cross,
    number['price_change'] AS price_change, number['day_of_week'] AS day_of_week,
    number['month'] AS month
FROM ${json_fields}
