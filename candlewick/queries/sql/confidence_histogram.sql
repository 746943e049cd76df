WITH measured AS (
    SELECT 'probability' AS column_name, probability AS value, 30 AS n_bins
    FROM ${decode_predictions}
    WHERE probability IS NOT NULL
)
SELECT bin, bin_low, bin_high, n_rows AS n_predictions FROM ${equal_width_bins}
