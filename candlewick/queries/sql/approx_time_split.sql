WITH recent AS (
    SELECT date, quantile_disc(date, 0.8) OVER () AS split_date
    FROM feature_rows
    WHERE date >= DATE '2010-01-01'
)
SELECT
    count(*) AS n_rows, split_date,
    count(*) FILTER (date < split_date) AS n_train,
    count(*) FILTER (date >= split_date) AS n_test
FROM recent
GROUP BY split_date
