SELECT *
FROM ${running_stats_stream}
JOIN (
    SELECT
        seq,
        if(row_number() OVER (ORDER BY seq) <= count(*) OVER () // 2, 'batch', 'stream') AS origin
    FROM feature_messages
) USING (seq)
