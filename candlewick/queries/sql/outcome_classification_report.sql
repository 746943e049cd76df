WITH
    judged AS (SELECT * FROM ${judged_predictions} WHERE correct IS NOT NULL),
    counts AS (
        SELECT
            class,
            (SELECT count(*) FROM judged WHERE prediction = class AND correct) AS hits,
            (SELECT count(*) FROM judged WHERE prediction = class) AS calls,
            (SELECT count(*) FROM judged WHERE outcome = class) AS support
        FROM (VALUES (0), (1)) AS classes (class)
    ),
    classes AS (
        SELECT
            class::VARCHAR AS label,
            coalesce(hits / nullif(calls, 0), 0) AS "precision",
            coalesce(hits / nullif(support, 0), 0) AS recall,
            coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
            support
        FROM counts
    ),
    lines AS (
        SELECT * FROM classes
        UNION ALL
        SELECT 'macro', avg(COLUMNS(['precision', 'recall', 'f1'])), sum(support)::BIGINT
        FROM classes
        UNION ALL
        SELECT
            'weighted',
            sum(COLUMNS(['precision', 'recall', 'f1']) * support) / greatest(sum(support), 1),
            sum(support)::BIGINT
        FROM classes
    )
SELECT *, (SELECT coalesce(avg(correct::INTEGER), 0) FROM judged) AS accuracy FROM lines
