WITH correlated AS (
    SELECT
        name AS feature,
        if(min(value) < max(value) AND min(label) < max(label), corr(value, label), NULL) AS corr
    FROM ${model_columns} LEFT JOIN ${feature_values} USING (name)
    WHERE name <> 'target'
    GROUP BY name
)
SELECT *, (row_number() OVER (ORDER BY abs(corr) DESC NULLS LAST, feature))::INTEGER AS place
FROM correlated
