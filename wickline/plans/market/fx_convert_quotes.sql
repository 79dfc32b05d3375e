SELECT q.quote_id, q.pair, q.quoted_at, r.quoted_at AS rate_at, coalesce(r.price, 86.5) AS usd_inr,
       q.price * usd_inr AS price_inr, q.volume
FROM ${usable_quotes} q
ASOF LEFT JOIN (SELECT * FROM ${standing_quotes} WHERE pair = 'USDINR' AND NOT testnet) r ON q.quoted_at >= r.quoted_at
WHERE q.pair LIKE '%USDT'
