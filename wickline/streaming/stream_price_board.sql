WITH newest AS (
    SELECT * FROM ${standing_quotes} WHERE NOT testnet QUALIFY quoted_at = max(quoted_at) OVER (PARTITION BY pair)
), rated AS (SELECT *, coalesce((SELECT price FROM newest WHERE pair = 'USDINR'), 86.5) AS usd_inr FROM newest)
SELECT symbol, quoted_by AS provider, quoted_at, price AS usdt, usd_inr, price * usd_inr AS inr
FROM coins JOIN rated ON pair = symbol || 'USDT'
