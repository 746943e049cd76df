SELECT ticker, day AS date, open, high, low, close, adj_close, trunc(volume)::BIGINT AS volume
FROM ${judged_bars}
WHERE breach IS NULL AND copy_no = 1
