SELECT
    ticker, date, open, high, low, close, adj_close, volume,
    CASE WHEN breach = 'missing' OR copy_no = 1 THEN breach ELSE 'duplicate' END AS reason
FROM ${judged_bars}
WHERE breach IS NOT NULL OR copy_no > 1
