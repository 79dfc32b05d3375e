WITH points AS (
    SELECT *, least(steps, 30) AS n, unnest(range(1, least(steps, 30) + 1))::INT AS position
    FROM ${request_contexts} WHERE timeframe IN ('hourly', 'daily') AND steps >= 1 AND len(closes) = 60
)
SELECT request_id, position, if(timeframe = 'hourly', position || ' h', 'Day ' || position) AS label,
       floor(closes[n - position + 1] * 100 + 0.5) / 100 AS actual,
       CASE WHEN position = n THEN closes[1] + (closes[1] - closes[10]) / 9 END AS predicted
FROM points
