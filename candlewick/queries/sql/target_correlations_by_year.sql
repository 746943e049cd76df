SELECT
    year, name AS feature, count(*) AS n_rows,
    if(min(value) < max(value) AND min(label) < max(label), corr(value, label), NULL) AS corr
FROM ${feature_values}
WHERE name <> 'target'
GROUP BY year, name
