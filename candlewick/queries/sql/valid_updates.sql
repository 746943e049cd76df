WITH daily_bars AS (SELECT * FROM bar_updates)
SELECT
    ticker, day AS date, open, high, low, close, adj_close, trunc(volume)::BIGINT AS volume,
    update_id
FROM ${judged_bars}
WHERE breach IS NULL
