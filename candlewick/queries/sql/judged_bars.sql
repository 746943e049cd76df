-- Each row of daily_bars with its day, its number among equal rows, and the first rule it breaks.
-- Other raw bars are judged by naming them daily_bars in an enclosing WITH clause.
SELECT
    *,
    CASE
        WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        THEN try_cast(left(date, 10) AS DATE)
    END AS day,
    row_number() OVER (
        PARTITION BY ticker, date, open, high, low, close, adj_close, volume
    ) AS copy_no,
    CASE
        WHEN date IS NULL OR NOT coalesce(
            isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
            AND isfinite(adj_close) AND isfinite(volume), false
        ) THEN 'missing'
        WHEN day IS NULL THEN 'bad_date'
        WHEN least(open, high, low, close, adj_close, trunc(volume)) <= 0 THEN 'non_positive'
        WHEN low > high THEN 'low_above_high'
        WHEN least(open, close) < low OR greatest(open, close) > high THEN 'outside_range'
    END AS breach
FROM daily_bars
