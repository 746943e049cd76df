-- The feature table of a relation named bars.
SELECT
    date, adj_close, volume, ticker, target, volatility, ma5_ratio, ma20_ratio, ma_cross,
    price_change, day_of_week, month
FROM ${history_windows}
WHERE place >= 20
