WITH daily_bars AS ${load_price_files}
SELECT * FROM ${clean_bars}
