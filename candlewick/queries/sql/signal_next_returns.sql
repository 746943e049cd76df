SELECT year(date)::INTEGER AS year, signal, count(*) AS n_signals, avg(next_return) AS mean_return
FROM ${judged_predictions}
WHERE signal IN ('UP', 'DOWN') AND outcome IS NOT NULL
GROUP BY ALL
