-- Each price file with its ticker, its size and its non-empty lines.
SELECT
    path,
    path[:-5] AS ticker,
    strlen(content) AS size_bytes,
    list_filter(
        regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
        lambda line: line <> ''
    ) AS lines
FROM price_files
WHERE path LIKE '%.csv' AND path NOT LIKE '%/%' AND path NOT LIKE '.%'
