SELECT
    trend_label,
    count(*) AS n_judged,
    count(*) FILTER (target = if(trend_label = 'UP', 1, 0)) AS n_correct,
    n_correct / n_judged AS accuracy
FROM ${running_stats_stream} JOIN ${decode_feature_messages} USING (seq)
WHERE target IN (0, 1)
GROUP BY trend_label
