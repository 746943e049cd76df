WITH
    predictions AS (SELECT * FROM ${decode_predictions} WHERE ticker IS NOT NULL),
    newest AS (
        SELECT DISTINCT ON (ticker)
            ticker, seq AS last_seq, date AS last_date, signal AS last_signal
        FROM predictions
        WHERE date IS NOT NULL
        ORDER BY date DESC, seq DESC
    )
SELECT
    ticker,
    count(*) AS n_predictions,
    count(*) FILTER (signal = 'UP') AS n_up,
    count(*) FILTER (signal = 'DOWN') AS n_down,
    avg(probability) AS mean_confidence,
    last_seq, last_date, last_signal
FROM predictions LEFT JOIN newest USING (ticker)
GROUP BY ALL
