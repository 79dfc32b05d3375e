SELECT request_id, coalesce(reject_reason, if(price IS NULL, 'no_quote', 'booked')) AS outcome,
       CASE WHEN outcome = 'booked' THEN price END AS executed_price, executed_price * quantity AS notional_value
FROM ${validate_orders}
JOIN (SELECT DISTINCT request_id, received_at FROM app_requests WHERE endpoint = 'paper') USING (request_id)
ASOF LEFT JOIN (SELECT * FROM ${standing_quotes} WHERE NOT testnet) ON pair = symbol AND received_at >= quoted_at
