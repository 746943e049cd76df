WITH final_days AS (
    SELECT
        ticker,
        date,
        (lead(adj_close) OVER history > adj_close)::INTEGER AS final_outcome,
        true AS is_matched
    FROM ${merge_bar_updates}
    WINDOW history AS (PARTITION BY ticker ORDER BY date, open, high, low, close, adj_close, volume)
    QUALIFY lead(date) OVER history IS DISTINCT FROM date
)
SELECT
    seq,
    ticker,
    date,
    prediction,
    final_outcome AS outcome,
    CASE
        WHEN ticker IS NULL OR date IS NULL OR prediction IS NULL THEN 'unusable'
        WHEN is_matched IS NULL THEN 'unmatched'
        WHEN final_outcome IS NULL THEN 'pending'
        WHEN prediction = final_outcome THEN 'right'
        ELSE 'wrong'
    END AS status,
    CASE
        WHEN opening.outcome IS NULL AND final_outcome IS NOT NULL THEN 'settled'
        WHEN opening.outcome <> final_outcome THEN 'revised'
        ELSE 'none'
    END AS change
FROM ${judged_predictions} AS opening
LEFT JOIN final_days USING (ticker, date)
