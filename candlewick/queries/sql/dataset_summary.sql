SELECT
    'daily_bars' AS dataset, count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers,
    8 AS n_columns, 'ticker,date,open,high,low,close,adj_close,volume' AS column_names
FROM daily_bars
UNION ALL
SELECT
    'feature_rows', count(*), count(DISTINCT ticker), 13,
    'row_id,date,adj_close,volume,ticker,target,volatility,ma5_ratio,ma20_ratio,ma_cross,'
    || 'price_change,day_of_week,month'
FROM feature_rows
