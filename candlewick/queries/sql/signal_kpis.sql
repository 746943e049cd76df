SELECT
    count(*) AS n_total,
    count(*) FILTER (signal = 'UP') AS n_up,
    count(*) FILTER (signal = 'DOWN') AS n_down,
    round(100 * n_up / nullif(n_total, 0), 1) AS up_percent,
    round(100 * n_down / nullif(n_total, 0), 1) AS down_percent,
    round(avg(probability), 3) AS mean_confidence
FROM ${decode_predictions}
