WITH
    bar_values AS ${bar_values},
    fences AS (
        SELECT
            column_name,
            quantile_cont(value, 0.25) AS q1,
            quantile_cont(value, 0.75) AS q3,
            q1 - 1.5 * (q3 - q1) AS lower_fence,
            q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM bar_values
        GROUP BY column_name
    )
SELECT
    column_name, q1, q3, lower_fence, upper_fence,
    count(*) FILTER (lower_fence - value > 1e-9 OR value - upper_fence > 1e-9) AS n_outliers,
    round(100 * n_outliers / count(*), 1) AS "percent"
FROM bar_values JOIN fences USING (column_name)
GROUP BY column_name, q1, q3, lower_fence, upper_fence
