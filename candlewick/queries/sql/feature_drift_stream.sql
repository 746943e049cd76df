WITH
    train AS (
        SELECT COLUMNS(* EXCLUDE (row_id, split, ticker, date, target))::DOUBLE
        FROM ${time_split}
        WHERE split = 'train'
    ),
    baseline AS (
        SELECT name, min(value) AS train_min, max(value) AS train_max, avg(value) AS train_mean
        FROM train UNPIVOT (value FOR name IN (COLUMNS(*)))
        GROUP BY name
    ),
    arrived AS (
        SELECT name, value
        FROM (SELECT * EXCLUDE (seq, corrupt, date, ticker, target) FROM ${scorable_messages})
        UNPIVOT (value FOR name IN (COLUMNS(*)))
    )
SELECT
    name AS feature, train_min, train_max, train_mean,
    count(value) AS n_messages,
    avg(value) AS stream_mean,
    count(*) FILTER (value < train_min OR value > train_max) AS n_outside
FROM ${model_columns} LEFT JOIN baseline USING (name) LEFT JOIN arrived USING (name)
WHERE name <> 'target'
GROUP BY ALL
