WITH firsts AS (
    SELECT min(seq) AS seq, * EXCLUDE (seq)
    FROM ${decode_feature_messages}
    WHERE NOT corrupt
    GROUP BY ALL
)
SELECT seq, ticker, date, payload FROM firsts JOIN feature_messages USING (seq)
