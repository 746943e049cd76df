WITH dated AS (
    SELECT
        seq, ticker,
        CASE
            WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_cast(left(date, 10) AS DATE)
        END AS day,
        day < max(day) OVER (
            PARTITION BY ticker ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS is_late
    FROM ${decode_feature_messages}
    WHERE ticker <> ''
)
SELECT
    ticker,
    count(*) AS n_messages,
    count(*) FILTER (seq NOT IN (SELECT seq FROM ${first_delivery_stream})) AS n_repeated,
    count(*) FILTER (day IS NULL) AS n_undated,
    count(*) FILTER (is_late) AS n_late,
    min(seq) AS first_seq,
    max(seq) AS last_seq
FROM dated
GROUP BY ticker
