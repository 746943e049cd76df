WITH running AS (
    SELECT
        seq, ticker, date,
        avg(adj_close) OVER so_far AS mean_price,
        min(adj_close) OVER so_far AS min_price,
        max(adj_close) OVER so_far AS max_price,
        coalesce(avg(volume) OVER so_far, 0) AS mean_volume,
        if(mean_price > 0, last_value(adj_close IGNORE NULLS) OVER so_far / mean_price, 1) AS ratio,
        count(adj_close) OVER so_far AS data_points
    FROM ${decode_feature_messages}
    WHERE ticker <> ''
    WINDOW so_far AS (PARTITION BY ticker ORDER BY seq ROWS UNBOUNDED PRECEDING)
)
SELECT
    seq, ticker, date, round(mean_price, 6) AS avg_price, round(min_price, 6) AS min_price,
    round(max_price, 6) AS max_price, round(mean_volume, 2) AS avg_volume, round(ratio, 4) AS trend,
    if(ratio - 1 > 1e-12, 'UP', 'DOWN') AS trend_label, data_points
FROM running
WHERE data_points >= 5
