WITH bars AS ${merge_bar_updates}
SELECT * FROM ${warmed_up_features}
