WITH daily_bars AS ${load_price_files}
SELECT
    path[:-5] AS ticker, place, coalesce(n_raw, 0) AS n_rows, coalesce(n_clean, 0) AS n_clean,
    first_date, last_date
FROM ${largest_price_files} LEFT JOIN ${ticker_cleaning_summary} ON path = ticker || '.csv'
