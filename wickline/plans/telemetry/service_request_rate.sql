SELECT to_timestamp(ending) AS window_end, sum(increase) AS requests, requests / 300 AS rate
FROM (SELECT *, unnest(range(minute, minute + 300, 60)) AS ending FROM ${counter_increases})
WHERE name = 'http_requests_total' GROUP BY ending
