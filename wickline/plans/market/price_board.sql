WITH chosen AS (
    SELECT * FROM ${ticker_entries} QUALIFY rank() OVER (PARTITION BY run_id ORDER BY provider, response_id) = 1
), priced AS (
    SELECT run_id, symbol, provider, fetched_at,
           coalesce(arg_min(price, position) FILTER (nested AND pair = exchange_symbol || 'USDT'),
                    arg_max(price, position) FILTER (pair = symbol || 'USDT')) AS usdt
    FROM chosen JOIN (SELECT *, unnest([symbol, exchange_symbol]) || 'USDT' AS pair FROM coins) USING (pair)
    GROUP BY ALL
)
SELECT priced.*, coalesce(r.price, 86.5) AS usd_inr, usdt * usd_inr AS inr
FROM priced
ASOF LEFT JOIN (SELECT * FROM ${standing_quotes} WHERE pair = 'USDINR' AND NOT testnet) r ON fetched_at >= quoted_at
WHERE usdt <> 0
