WITH
    known AS (SELECT * FROM ${valid_updates} UNION ALL SELECT *, NULL FROM ${clean_bars}),
    bars AS (
        SELECT *
        FROM known
        WINDOW earlier AS (
            PARTITION BY ticker
            ORDER BY update_id NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
        QUALIFY update_id IS NULL OR coalesce(date > max(date) OVER earlier, true)
    )
SELECT
    update_id, ticker, date, adj_close, volume, volatility, ma5_ratio, ma20_ratio, ma_cross,
    price_change, day_of_week, month
FROM ${warmed_up_features}
JOIN (SELECT update_id, ticker, date FROM bars WHERE update_id IS NOT NULL) USING (ticker, date)
