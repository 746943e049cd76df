WITH bars AS ${clean_bars}
SELECT * FROM ${warmed_up_features}
