SELECT
    (row_number() OVER (ORDER BY count(*) DESC, ticker))::INTEGER AS place,
    ticker,
    count(*) AS n_up
FROM ${decode_predictions}
WHERE ticker IS NOT NULL AND signal = 'UP'
GROUP BY ticker
QUALIFY place <= 10
