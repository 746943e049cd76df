SELECT
    list_max([low FOR low IN range(50, 100, 5) IF probability >= low / 100])::INTEGER AS band,
    count(*) AS n_judged,
    avg(probability) AS mean_confidence,
    avg(correct::INTEGER) AS accuracy
FROM ${judged_predictions}
WHERE correct IS NOT NULL AND probability BETWEEN 0.5 AND 1
GROUP BY band
