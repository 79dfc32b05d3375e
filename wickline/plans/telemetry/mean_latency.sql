SELECT instance, labels, to_timestamp(minute) AS window_end,
       coalesce(sum(increase) FILTER (name LIKE '%sum'), 0) AS seconds,
       coalesce(sum(increase) FILTER (name LIKE '%count'), 0) AS requests,
       seconds / nullif(requests, 0) AS mean_seconds
FROM ${counter_increases}
WHERE name IN ('http_request_duration_seconds_sum', 'http_request_duration_seconds_count') GROUP BY 1, 2, 3
