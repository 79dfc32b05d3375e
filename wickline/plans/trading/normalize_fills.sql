SELECT request_id, user_id, symbol, side, if(executed = 0, quantity, executed) AS quantity,
       if(executed > 0, reported_value / executed, 0) AS executed_price, reported_value AS notional_value, mode,
       coalesce(lower(report->>'status'), 'filled') AS status, received_at AS created_at,
       order_id AS exchange_order_id, rtrim(rtrim(printf('%.8f', o.quantity), '0'), '.') AS sent_quantity
FROM ${quoted_orders} o WHERE endpoint = 'order' AND order_id IS NOT NULL AND o.quantity > 0
