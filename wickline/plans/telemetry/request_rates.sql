SELECT instance, labels, scraped_at,
       sum(increase) OVER (counter RANGE 59999999 PRECEDING) / 60 AS rate_1m,
       sum(increase) OVER (counter RANGE 299999999 PRECEDING) / 300 AS rate_5m
FROM ${counter_increases} WHERE name = 'http_requests_total'
WINDOW counter AS (PARTITION BY instance, labels ORDER BY epoch_us(scraped_at))
