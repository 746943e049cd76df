SELECT ticker, date AS last_date, next_date, (next_date - date)::INTEGER AS n_days
FROM ${windowed_bars}
WHERE n_days > 5
