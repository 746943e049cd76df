WITH
    complete AS (SELECT * FROM ${judged_bars} WHERE breach IS DISTINCT FROM 'missing'),
    dated AS (SELECT * FROM complete WHERE copy_no = 1 AND day IS NOT NULL),
    outside AS (SELECT * FROM dated WHERE breach = 'outside_range')
SELECT 'missing' AS fault, column_name, n_missing AS n_rows FROM ${bar_column_profile}
UNION ALL SELECT 'duplicate', '*', count(*) FROM complete WHERE copy_no > 1
UNION ALL SELECT 'bad_date', 'date', count(*) FROM complete WHERE copy_no = 1 AND day IS NULL
UNION ALL SELECT 'fractional', 'volume', count(*) FROM dated WHERE volume <> trunc(volume)
UNION ALL SELECT 'non_positive', 'open', count(*) FROM dated WHERE open <= 0
UNION ALL SELECT 'non_positive', 'high', count(*) FROM dated WHERE high <= 0
UNION ALL SELECT 'non_positive', 'low', count(*) FROM dated WHERE low <= 0
UNION ALL SELECT 'non_positive', 'close', count(*) FROM dated WHERE close <= 0
UNION ALL SELECT 'non_positive', 'adj_close', count(*) FROM dated WHERE adj_close <= 0
UNION ALL SELECT 'non_positive', 'volume', count(*) FROM dated WHERE trunc(volume) <= 0
UNION ALL SELECT 'low_above_high', 'low', count(*) FROM dated WHERE breach = 'low_above_high'
UNION ALL SELECT 'outside_range', 'open', count(*) FROM outside WHERE open < low OR open > high
UNION ALL SELECT 'outside_range', 'close', count(*) FROM outside WHERE close < low OR close > high
