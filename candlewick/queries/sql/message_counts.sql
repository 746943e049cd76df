SELECT
    count(*) AS n_read,
    count(*) FILTER (corrupt) AS n_corrupt,
    (SELECT count(*) FROM ${scorable_messages}) AS n_scored,
    (SELECT count(*) FROM ${running_stats_stream}) AS n_stats
FROM ${decode_feature_messages}
