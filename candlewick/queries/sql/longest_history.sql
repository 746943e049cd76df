WITH features AS ${unscaled_features}
SELECT ticker, date, adj_close, volume
FROM features
WHERE ticker = (SELECT ticker FROM features GROUP BY ticker ORDER BY count(*) DESC, ticker LIMIT 1)
