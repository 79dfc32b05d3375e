WITH handlers AS (
    SELECT instance, scraped_at, coalesce(label_values[list_position(label_keys, 'handler')], 'all') AS handler,
           coalesce(sum(value) FILTER (name = 'http_requests_total'), 0) AS requests,
           coalesce(1000 * sum(value) FILTER (name LIKE '%sum') / nullif(sum(value) FILTER (name LIKE '%count'), 0), 0)
               AS avg_latency_ms
    FROM ${sample_lines}
    WHERE name IN ('http_requests_total', 'http_request_duration_seconds_sum', 'http_request_duration_seconds_count')
    GROUP BY 1, 2, 3
)
SELECT instance, scraped_at,
       row_number() OVER (PARTITION BY instance, scraped_at ORDER BY requests DESC, handler)::INT AS position,
       handler, requests, avg_latency_ms
FROM handlers QUALIFY position <= 8
