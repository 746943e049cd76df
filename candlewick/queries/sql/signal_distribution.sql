SELECT
    signal, count(*) AS n_predictions,
    (row_number() OVER (ORDER BY count(*) DESC, signal))::INTEGER AS place
FROM ${decode_predictions}
WHERE signal IS NOT NULL
GROUP BY signal
