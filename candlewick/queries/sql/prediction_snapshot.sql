SELECT (row_number() OVER (ORDER BY date NULLS LAST, ticker NULLS LAST, seq))::INTEGER AS place, *
FROM (SELECT * FROM ${decode_predictions} ORDER BY seq LIMIT 5000)
