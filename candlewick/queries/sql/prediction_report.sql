SELECT 'kpi' AS section, item, value
FROM (SELECT COLUMNS(*)::DOUBLE FROM ${signal_kpis})
UNPIVOT INCLUDE NULLS (value FOR item IN (COLUMNS(*)))
UNION ALL SELECT 'signal', signal, n_predictions FROM ${signal_distribution}
UNION ALL SELECT 'confidence', bin::VARCHAR, n_predictions FROM ${confidence_histogram}
UNION ALL SELECT 'ticker', ticker, n_predictions FROM ${live_signal_board}
UNION ALL SELECT 'top_up', ticker, n_up FROM ${top_up_tickers}
UNION ALL SELECT 'latest', seq::VARCHAR, place FROM ${latest_predictions}
