SELECT
    ticker,
    count(*) AS n_raw,
    count(clean_day) AS n_clean,
    greatest(n_clean - 19, 0) AS n_features,
    (n_raw - n_clean) / n_raw AS dropped_share,
    min(clean_day) AS first_date,
    max(clean_day) AS last_date
FROM (SELECT ticker, if(breach IS NULL AND copy_no = 1, day, NULL) AS clean_day FROM ${judged_bars})
GROUP BY ticker
