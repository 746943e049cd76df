WITH closing AS (
    SELECT ticker, date, arg_max(adj_close, place) AS price FROM ${windowed_bars} GROUP BY ALL
), trading_days AS (
    SELECT *, lead(date) OVER calendar AS next_date, lead(price) OVER calendar AS next_price
    FROM closing
    WINDOW calendar AS (PARTITION BY ticker ORDER BY date)
), signals AS (
    SELECT ticker, date, arg_max(signal, seq) AS signal
    FROM ${decode_predictions}
    WHERE signal IN ('UP', 'DOWN')
    GROUP BY ALL
)
SELECT
    ticker,
    min(date) AS start_date,
    max(next_date) AS end_date,
    count(*) AS n_days,
    count(*) FILTER (signal = 'UP') AS n_up,
    product(if(signal = 'UP', next_price / price, 1)) - 1 AS strategy_return,
    arg_max(next_price, date) / arg_min(price, date) - 1 AS hold_return
FROM trading_days
JOIN signals USING (ticker, date)
WHERE next_date IS NOT NULL
GROUP BY ticker
