WITH ticks AS (
    SELECT *, unnest(['hourly', 'daily']) AS timeframe, unnest([3600, 86400]) AS seconds
    FROM ${usable_quotes} WHERE provider <> 'testnet'
)
SELECT pair, timeframe, floor(epoch(quoted_at) / seconds)::BIGINT * seconds AS ts,
       first(price ORDER BY quoted_at, quote_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY quoted_at, quote_id) AS close, sum(volume) FILTER (isfinite(volume)) AS volume,
       count(*) AS ticks
FROM ticks GROUP BY ALL
