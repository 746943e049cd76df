-- The nine model features and the label, and which of them are scaled.
SELECT name, position <= 7 AS is_scaled
FROM unnest([
    'adj_close', 'volume', 'volatility', 'ma5_ratio', 'ma20_ratio', 'ma_cross', 'price_change',
    'day_of_week', 'month', 'target'
]) WITH ORDINALITY AS listed (name, position)
