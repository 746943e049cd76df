WITH histories AS ${windowed_bars}
SELECT
    'labelled' AS stage, target, count(*) AS n_rows,
    round(100 * count(*) / sum(count(*)) OVER (), 2) AS "percent"
FROM histories
GROUP BY target
UNION ALL
SELECT 'features', target, count(*), round(100 * count(*) / sum(count(*)) OVER (), 1)
FROM histories
WHERE place >= 20
GROUP BY target
