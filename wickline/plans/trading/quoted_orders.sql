-- The distinct orders, each with the quote of its moment and the exchange's report.
WITH placed AS (
    SELECT DISTINCT request_id, endpoint, received_at, user_id, upper(symbol) AS symbol, lower(side) AS side,
           NUMBER(quantity) AS quantity, coalesce(nullif(lower(exchange_mode), ''), 'live') AS mode, confirm_live,
           TRY_CAST(report AS JSON) AS report, floor(epoch(received_at) / 86400) AS day
    FROM app_requests WHERE endpoint IN ('order', 'paper')
)
SELECT placed.*, quote_id, price, price * quantity AS notional, report->>'orderId' AS order_id,
       coalesce(NUMBER(report->>'executedQty'), 0) AS executed,
       coalesce(NUMBER(report->>'cummulativeQuoteQty'), 0) AS reported_value,
       (SELECT coalesce(sum(notional_value), 0) FROM trades t
        WHERE t.user_id = placed.user_id AND t.mode = placed.mode AND floor(epoch(created_at) / 86400) = day
          AND isfinite(notional_value)) AS opening
FROM placed
ASOF LEFT JOIN ${standing_quotes} ON pair = symbol AND testnet = (mode = 'testnet') AND received_at >= quoted_at
