SELECT pair, if(provider = 'testnet', 'testnet', 'live') AS mode, date_trunc('minute', quoted_at) AS minute_start,
       count(*) AS attempts, min(provider) FILTER (usable) AS provider,
       first(price ORDER BY provider, quoted_at DESC, quote_id DESC) FILTER (usable) AS price
FROM (SELECT DISTINCT *, isfinite(price) AND price > 0 AS usable FROM quotes) GROUP BY 1, 2, 3
