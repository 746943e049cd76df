SELECT
    column_name,
    if(min(value) < max(value) AND min(adj_close) < max(adj_close), corr(value, adj_close), NULL)
        AS corr,
    coalesce(corr >= 0.99, false) AS redundant
FROM (SELECT unnest(['open', 'high', 'low', 'close', 'volume']) AS column_name)
LEFT JOIN ${bar_values} USING (column_name)
GROUP BY column_name
