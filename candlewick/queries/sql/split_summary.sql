SELECT split, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date, 9 AS n_features
FROM ${time_split}
GROUP BY split
