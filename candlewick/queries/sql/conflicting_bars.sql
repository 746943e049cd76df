SELECT
    ticker,
    date,
    count(*) AS n_rows,
    count(DISTINCT (open, high, low, close, adj_close, volume)) AS n_versions,
    min(adj_close) AS min_adj_close,
    max(adj_close) AS max_adj_close
FROM ${clean_bars}
GROUP BY ticker, date
HAVING count(*) > 1
