WITH spread AS (
    SELECT increase, label_values[list_position(label_keys, 'le')] AS le,
           unnest(range(minute, minute + 300, 60)) AS ending
    FROM ${counter_increases} WHERE name = 'http_request_duration_seconds_bucket'
), buckets AS (
    SELECT ending, if(le = '+Inf', 'inf'::DOUBLE, NUMBER(le)) AS u, sum(increase) AS c
    FROM spread WHERE u IS NOT NULL GROUP BY ALL
), ladder AS (
    SELECT *, max(c) FILTER (isinf(u)) OVER (PARTITION BY ending) AS requests,
           lag(u) OVER steps AS l, coalesce(lag(c) OVER steps, 0) AS b
    FROM buckets WINDOW steps AS (PARTITION BY ending ORDER BY u)
)
SELECT to_timestamp(ending) AS window_end, requests,
       if(isinf(u), l, coalesce(l, 0) + (u - coalesce(l, 0)) * (0.95 * requests - b) / (c - b)) AS p95_seconds
FROM ladder WHERE requests > 0 AND c >= 0.95 * requests QUALIFY u = min(u) OVER (PARTITION BY ending)
