SELECT
    seq, ticker,
    row_number() OVER (PARTITION BY ticker ORDER BY date, seq) AS place,
    date, adj_close,
    if(signal = 'UP', adj_close, NULL) AS up_price,
    if(signal = 'DOWN', adj_close, NULL) AS down_price
FROM ${decode_predictions}
WHERE ticker IS NOT NULL AND date IS NOT NULL
