SELECT ticker, place, date, adj_close, ma5, ma20, ma5_ratio, ma20_ratio, ma_cross
FROM ${windowed_bars}
