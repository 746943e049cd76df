-- Each row of a relation named bars with everything that follows from its ticker's history.
SELECT
    ticker, date, adj_close, volume,
    row_number() OVER history AS place,
    lead(adj_close) OVER history AS next_price,
    lead(date) OVER history AS next_date,
    coalesce(next_price > adj_close, false)::INTEGER AS target,
    if(place >= 5, avg(adj_close) OVER (history ROWS 4 PRECEDING), NULL) AS ma5,
    if(place >= 20, avg(adj_close) OVER (history ROWS 19 PRECEDING), NULL) AS ma20,
    (high - low) / low AS volatility,
    adj_close / ma5 AS ma5_ratio,
    adj_close / ma20 AS ma20_ratio,
    ma5 - ma20 AS ma_cross,
    adj_close / lag(adj_close) OVER history - 1 AS price_change,
    (isodow(date) - 1)::INTEGER AS day_of_week,
    month(date)::INTEGER AS month
FROM bars
WINDOW history AS (PARTITION BY ticker ORDER BY date, open, high, low, close, adj_close, volume)
