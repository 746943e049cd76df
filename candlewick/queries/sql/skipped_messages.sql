WITH decoded AS (SELECT * FROM ${decode_feature_messages} JOIN feature_messages USING (seq))
SELECT seq, 'scoring' AS consumer, if(corrupt, 'corrupt', 'missing_feature') AS reason, payload
FROM decoded ANTI JOIN ${scorable_messages} USING (seq)
UNION ALL
SELECT
    seq, 'statistics',
    CASE WHEN corrupt THEN 'corrupt' WHEN ticker <> '' THEN 'warm_up' ELSE 'no_ticker' END,
    payload
FROM decoded ANTI JOIN ${running_stats_stream} USING (seq)
