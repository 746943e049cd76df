-- One row per unscaled feature row and numeric column.
SELECT row_no, year, label, name, value
FROM (
    SELECT
        row_number() OVER () AS row_no,
        year(date)::INTEGER AS year,
        target AS label,
        COLUMNS(* EXCLUDE (date, ticker))::DOUBLE
    FROM ${unscaled_features}
)
UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (row_no, year, label))))
