SELECT
    ticker,
    count(*) AS n_predictions,
    count(correct) AS n_judged,
    count(*) FILTER (correct) AS n_correct,
    n_correct / nullif(n_judged, 0) AS accuracy
FROM ${judged_predictions}
WHERE ticker IS NOT NULL
GROUP BY ticker
