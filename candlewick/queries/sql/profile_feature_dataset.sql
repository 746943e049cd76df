SELECT 'class' AS section, target::VARCHAR AS item, n_rows::DOUBLE AS value
FROM ${class_balance}
WHERE stage = 'features'
UNION ALL SELECT column_name || '_bin', bin::VARCHAR, n_rows FROM ${price_volume_histograms}
UNION ALL SELECT 'year', year::VARCHAR, n_rows FROM ${records_per_year}
UNION ALL SELECT 'correlation', col_a || '|' || col_b, corr FROM ${correlation_matrix}
UNION ALL SELECT 'longest', ticker, count(*) FROM ${longest_history} GROUP BY ticker
