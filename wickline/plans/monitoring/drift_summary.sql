SELECT symbol, timeframe, count(*) FILTER (drifted)::INT AS drifted_columns, drifted_columns / 4 AS drift_share,
       max(ks_statistic) AS max_statistic, drift_share >= 0.5 AS retrain
FROM ${drift_report} GROUP BY symbol, timeframe
