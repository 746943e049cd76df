WITH
    inputs AS ${time_split},
    ranges AS (
        SELECT min(COLUMNS(*)) AS 'lowest_\0', max(COLUMNS(*)) AS 'highest_\0'
        FROM inputs
        WHERE split = 'train'
        HAVING count(*) > 0
    )
SELECT
    row_id,
    split,
    (adj_close - lowest_adj_close)
        / coalesce(nullif(highest_adj_close - lowest_adj_close, 0), 1) AS adj_close,
    (volume - lowest_volume)
        / coalesce(nullif(highest_volume - lowest_volume, 0), 1) AS volume,
    (volatility - lowest_volatility)
        / coalesce(nullif(highest_volatility - lowest_volatility, 0), 1) AS volatility,
    (ma5_ratio - lowest_ma5_ratio)
        / coalesce(nullif(highest_ma5_ratio - lowest_ma5_ratio, 0), 1) AS ma5_ratio,
    (ma20_ratio - lowest_ma20_ratio)
        / coalesce(nullif(highest_ma20_ratio - lowest_ma20_ratio, 0), 1) AS ma20_ratio,
    (ma_cross - lowest_ma_cross)
        / coalesce(nullif(highest_ma_cross - lowest_ma_cross, 0), 1) AS ma_cross,
    (price_change - lowest_price_change)
        / coalesce(nullif(highest_price_change - lowest_price_change, 0), 1) AS price_change
FROM inputs, ranges
