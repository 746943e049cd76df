SELECT * FROM ${running_stats_stream}
