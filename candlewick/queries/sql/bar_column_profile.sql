WITH present AS (
    SELECT
        count(*) AS n_rows,
        count(ticker) AS ticker,
        count(date) AS date,
        count(*) FILTER (isfinite(open)) AS open,
        count(*) FILTER (isfinite(high)) AS high,
        count(*) FILTER (isfinite(low)) AS low,
        count(*) FILTER (isfinite(close)) AS close,
        count(*) FILTER (isfinite(adj_close)) AS adj_close,
        count(*) FILTER (isfinite(volume)) AS volume
    FROM daily_bars
)
SELECT
    column_name,
    if(column_name IN ('ticker', 'date'), 'string', 'double') AS data_type,
    n_rows - n_present AS n_missing,
    n_present
FROM present
UNPIVOT (n_present FOR column_name IN (ticker, date, open, high, low, close, adj_close, volume))
