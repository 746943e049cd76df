-- Histograms of a relation named measured, with the columns column_name, value and n_bins.
WITH
    ranges AS (
        SELECT
            column_name, n_bins,
            min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
            max(value) + if(min(value) = max(value), 0.5, 0) AS hi
        FROM measured
        GROUP BY column_name, n_bins
    ),
    binned AS (
        SELECT
            column_name, value,
            least(1 + floor(n_bins * (value - lo) / (hi - lo)), n_bins)::INTEGER AS bin
        FROM measured JOIN ranges USING (column_name, n_bins)
    ),
    bins AS (SELECT *, unnest(generate_series(1, n_bins))::INTEGER AS bin FROM ranges)
SELECT
    column_name, bin,
    lo + (bin - 1) * (hi - lo) / n_bins AS bin_low,
    lo + bin * (hi - lo) / n_bins AS bin_high,
    count(value) AS n_rows
FROM bins LEFT JOIN binned USING (column_name, bin)
GROUP BY ALL
