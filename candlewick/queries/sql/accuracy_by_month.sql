SELECT
    date_trunc('month', date)::DATE AS month_start,
    count(*) AS n_judged,
    count(*) FILTER (correct) AS n_correct,
    n_correct / n_judged AS accuracy,
    greatest(avg(outcome), 1 - avg(outcome)) AS majority_share
FROM ${judged_predictions}
WHERE correct IS NOT NULL
GROUP BY month_start
