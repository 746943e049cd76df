SELECT
    row_id,
    CASE
        WHEN row_number() OVER (ORDER BY date, ticker, row_id) <= count(*) OVER () * 4 // 5
        THEN 'train' ELSE 'test'
    END AS split,
    ticker, date, adj_close, volume, volatility, ma5_ratio, ma20_ratio, ma_cross, price_change,
    day_of_week, month, target
FROM feature_rows
WHERE date >= DATE '2010-01-01'
