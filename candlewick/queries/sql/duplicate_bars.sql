SELECT ticker, date, open, high, low, close, adj_close, volume, count(*) AS n_extra
FROM ${rejected_bars}
WHERE reason = 'duplicate'
GROUP BY ALL
