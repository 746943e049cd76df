SELECT year(date)::INTEGER AS year, count(*) AS n_rows FROM ${unscaled_features} GROUP BY ALL
