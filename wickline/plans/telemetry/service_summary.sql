SELECT instance, scraped_at, count(value) AS sample_count,
       coalesce(sum(value) FILTER (name = 'http_requests_total'), 0) AS total_requests,
       coalesce(sum(value) FILTER (name = 'http_response_size_bytes_sum'), 0) AS response_bytes,
       coalesce(1000 * sum(value) FILTER (name = 'http_request_duration_seconds_sum') / nullif(total_requests, 0), 0)
           AS avg_latency_ms
FROM (SELECT DISTINCT instance, scraped_at FROM metric_scrapes)
LEFT JOIN ${sample_lines} USING (instance, scraped_at) GROUP BY instance, scraped_at
