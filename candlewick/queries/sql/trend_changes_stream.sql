WITH turns AS (
    SELECT seq, ticker, date, trend_label, data_points
    FROM ${running_stats_stream}
    QUALIFY trend_label <> lag(trend_label) OVER (PARTITION BY ticker ORDER BY seq)
)
SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY seq) AS change_no FROM turns
