SELECT ticker, row_number() OVER (ORDER BY ticker) AS place
FROM ${decode_predictions}
WHERE ticker IS NOT NULL
GROUP BY ticker
