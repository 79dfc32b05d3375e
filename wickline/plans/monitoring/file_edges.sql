SELECT path, len(texts) AS row_count, texts[1] AS first_text, texts[2] AS second_text, texts[-2] AS next_to_last_text,
       texts[-1] AS last_text, min_ts, max_ts
FROM (
    SELECT path, list(timestamp_text ORDER BY seq) AS texts, min(seconds) AS min_ts, max(seconds) AS max_ts
    FROM ${raw_lines} GROUP BY path
)
