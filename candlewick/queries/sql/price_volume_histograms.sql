WITH measured AS (
    SELECT name AS column_name, value, 150 AS n_bins
    FROM ${feature_values}
    WHERE name IN ('adj_close', 'volume')
)
SELECT * FROM ${equal_width_bins}
