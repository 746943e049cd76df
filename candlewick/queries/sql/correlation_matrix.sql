WITH
    cells AS MATERIALIZED ${feature_values},
    defined AS (
        SELECT a.name AS col_a, b.name AS col_b, corr(a.value, b.value) AS corr
        FROM cells AS a JOIN cells AS b USING (row_no)
        GROUP BY a.name, b.name
        HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
    ),
    pairs AS (
        SELECT name AS col_a, unnest((SELECT list(name) FROM ${model_columns})) AS col_b
        FROM ${model_columns}
    )
SELECT col_a, col_b, corr FROM pairs LEFT JOIN defined USING (col_a, col_b)
