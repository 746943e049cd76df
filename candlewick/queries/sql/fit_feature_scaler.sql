SELECT name AS feature, min(value) AS min_value, max(value) AS max_value
FROM ${model_columns} LEFT JOIN ${feature_values} USING (name)
WHERE is_scaled
GROUP BY name
