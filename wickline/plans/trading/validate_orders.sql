SELECT request_id, if(endpoint = 'paper', 'paper', mode) AS mode, symbol, side, quantity,
       CASE WHEN endpoint = 'order' AND mode NOT IN ('live', 'testnet') THEN 'unknown_mode'
            WHEN endpoint = 'order' AND mode = 'live' THEN 'mode_disabled'
            WHEN endpoint = 'order' AND confirm_live IS NOT TRUE THEN 'not_confirmed'
            WHEN coalesce(user_id, '') = '' THEN 'no_user'
            WHEN NOT regexp_full_match(coalesce(symbol, ''), '[A-Z0-9]{6,15}') THEN 'bad_symbol'
            WHEN coalesce(side, '') NOT IN ('buy', 'sell') THEN 'bad_side'
            WHEN quantity IS NULL THEN 'quantity_not_numeric'
            WHEN quantity <= 0 THEN 'quantity_not_positive' END AS reject_reason
FROM ${quoted_orders}
