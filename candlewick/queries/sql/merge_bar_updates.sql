WITH winners AS (
    SELECT *
    FROM ${valid_updates}
    QUALIFY update_id = max(update_id) OVER (PARTITION BY ticker, date)
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM ${clean_bars} ANTI JOIN winners USING (ticker, date)
