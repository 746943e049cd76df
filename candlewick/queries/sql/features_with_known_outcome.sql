SELECT
    date, adj_close, volume, ticker, target, volatility, ma5_ratio, ma20_ratio, ma_cross,
    price_change, day_of_week, month
FROM ${windowed_bars}
WHERE place >= 20 AND next_price IS NOT NULL
