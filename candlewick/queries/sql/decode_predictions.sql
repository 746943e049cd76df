WITH messages AS (SELECT * FROM prediction_messages)
SELECT
    seq,
    text['ticker'] AS ticker,
    CASE
        WHEN regexp_full_match(text['date'], '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        THEN try_cast(left(text['date'], 10) AS DATE)
    END AS date,
    number['adj_close'] AS adj_close,
    number['volume'] AS volume,
    CASE number['prediction'] WHEN 0 THEN 0 WHEN 1 THEN 1 END AS prediction,
    text['signal'] AS signal,
    number['probability'] AS probability
FROM ${json_fields}
WHERE NOT corrupt
