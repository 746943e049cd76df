SELECT ticker, date, adj_close, volume, target, next_price IS NULL AS is_last FROM ${windowed_bars}
