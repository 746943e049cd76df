SELECT
    (row_number() OVER (ORDER BY date DESC, seq DESC))::INTEGER AS place,
    seq, date, ticker, adj_close AS price, signal, probability
FROM ${decode_predictions}
WHERE date IS NOT NULL
QUALIFY place <= 20
