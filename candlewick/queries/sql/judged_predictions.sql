-- Each prediction with the move from the last bar of its day to the bar after that.
SELECT
    predictions.*,
    (next_price > bar.adj_close)::INTEGER AS outcome,
    prediction = outcome AS correct,
    next_price / bar.adj_close - 1 AS next_return
FROM ${decode_predictions} AS predictions
LEFT JOIN (SELECT * FROM ${windowed_bars} WHERE next_date > date) AS bar
    ON bar.ticker = predictions.ticker AND bar.date = predictions.date
