SELECT (row_number() OVER (ORDER BY ticker, date, row_id))::INTEGER AS place, *
FROM feature_rows
QUALIFY place <= 50000
