WITH
    stages (stage_no, stage, reason) AS (
        VALUES
            (0, 'raw', NULL), (1, 'complete', 'missing'), (2, 'distinct', 'duplicate'),
            (3, 'dated', 'bad_date'), (4, 'positive', 'non_positive'),
            (5, 'valid_range', 'low_above_high'), (6, 'within_range', 'outside_range'),
            (7, 'warmed_up', 'warm_up')
    ),
    dropped AS (
        SELECT reason FROM ${rejected_bars}
        UNION ALL
        SELECT 'warm_up' FROM ${windowed_bars} WHERE place < 20
    )
SELECT
    stage_no,
    stage,
    (SELECT count(*) FROM daily_bars)
        - (sum(count(dropped.reason)) OVER (ORDER BY stage_no))::BIGINT AS n_rows,
    count(dropped.reason) AS n_dropped
FROM stages LEFT JOIN dropped ON stages.reason = dropped.reason
GROUP BY stage_no, stage
