SELECT
    (row_number() OVER (ORDER BY size_bytes DESC, path))::INTEGER AS place,
    path, size_bytes, size_bytes // 1024 AS size_kb
FROM ${price_file_lines}
QUALIFY place <= 100
