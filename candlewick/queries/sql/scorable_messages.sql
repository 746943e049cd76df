-- The decoded feature messages that have all nine model features.
SELECT *
FROM ${decode_feature_messages}
WHERE COLUMNS(* EXCLUDE (date, ticker, target)) IS NOT NULL
