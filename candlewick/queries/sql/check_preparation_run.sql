WITH daily_bars AS ${load_price_files},
feature_rows AS ${scaled_features},
labels AS (SELECT * FROM ${class_balance} WHERE stage = 'labelled'),
scaled AS ${scaled_column_ranges}
SELECT 'rows' AS section, stage AS item, n_rows::DOUBLE AS value FROM ${cleaning_funnel}
UNION ALL SELECT 'fault', fault || '|' || column_name, n_rows FROM ${audit_daily_bars}
UNION ALL SELECT 'outliers', column_name, n_outliers FROM ${iqr_outliers}
UNION ALL SELECT 'label_rows', target::VARCHAR, n_rows FROM labels
UNION ALL SELECT 'label_percent', target::VARCHAR, "percent" FROM labels
UNION ALL SELECT 'scaled_min', feature, min_value FROM scaled
UNION ALL SELECT 'scaled_max', feature, max_value FROM scaled
