-- Each counter's increase at each of its scrapes, and the whole minute at or after that scrape in epoch seconds.
SELECT *, lag(value) OVER (PARTITION BY instance, name, labels ORDER BY scraped_at) AS previous,
       CASE WHEN previous IS NULL THEN 0 WHEN value < previous THEN value ELSE value - previous END AS increase,
       (epoch_us(scraped_at) + 59999999) // 60000000 * 60 AS minute
FROM (
    SELECT * FROM ${sample_lines} QUALIFY line_no = max(line_no) OVER (PARTITION BY instance, scraped_at, name, labels)
)
