SELECT request_id, symbol AS pair, quantity, if(price IS NULL, 'no_quote', 'priced') AS status, quote_id, price,
       notional
FROM ${quoted_orders} WHERE quantity > 0
