WITH
    bar_values AS ${bar_values},
    quartiles AS (
        SELECT
            ticker, column_name,
            quantile_cont(value, 0.25) AS q1,
            quantile_cont(value, 0.75) AS q3
        FROM bar_values
        GROUP BY ticker, column_name
    )
SELECT
    ticker, column_name, count(*) AS n_rows, q1, q3,
    count(*) FILTER (
        (q1 - 1.5 * (q3 - q1)) - value > 1e-9 OR value - (q3 + 1.5 * (q3 - q1)) > 1e-9
    ) AS n_outliers
FROM bar_values JOIN quartiles USING (ticker, column_name)
GROUP BY ticker, column_name, q1, q3
