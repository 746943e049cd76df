SELECT * FROM ${running_stats_stream} QUALIFY seq = max(seq) OVER (PARTITION BY ticker)
