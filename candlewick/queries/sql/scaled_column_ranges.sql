SELECT
    name AS feature, min(value) AS min_value, max(value) AS max_value,
    count(*) FILTER (value < 0 OR value > 1) AS n_outside
FROM ${model_columns}
LEFT JOIN (
    SELECT name, value
    FROM feature_rows
    UNPIVOT (value FOR name IN (
        adj_close, volume, volatility, ma5_ratio, ma20_ratio, ma_cross, price_change
    ))
) USING (name)
WHERE is_scaled
GROUP BY name
