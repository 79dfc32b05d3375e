SELECT coin, timeframe, count(*) AS n_predictions, count(miss) AS n_scored, sqrt(avg(miss * miss)) AS rmse,
       avg(miss) AS mae, 100 * avg(miss / greatest(abs(actual_price), 1e-8)) AS mape
FROM (
    SELECT *, CASE WHEN isfinite(predicted_price) THEN abs(actual_price - predicted_price) END AS miss
    FROM predictions JOIN ${grade_predictions} USING (id)
) GROUP BY ALL
