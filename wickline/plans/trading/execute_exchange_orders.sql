WITH RECURSIVE checked AS (
    SELECT *, coalesce(mode = 'testnet' AND side IN ('buy', 'sell') AND confirm_live AND user_id <> ''
                       AND regexp_full_match(symbol, '[A-Z0-9]{6,15}') AND quantity > 0, false) AS valid
    FROM ${quoted_orders} WHERE endpoint = 'order'
), queue AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, day ORDER BY request_id) AS turn
    FROM checked WHERE valid AND notional <= 250
), budgets AS (
    SELECT user_id, day, turn, opening AS spent FROM queue WHERE turn = 1
    UNION ALL
    SELECT user_id, day, turn + 1, if(spent + notional > 1000 OR order_id IS NULL, spent, spent + reported_value)
    FROM budgets JOIN queue USING (user_id, day, turn)
)
SELECT request_id,
       CASE WHEN NOT valid THEN 'invalid' WHEN price IS NULL THEN 'no_quote' WHEN notional > 250 THEN 'order_limit'
            WHEN spent + notional > 1000 THEN 'daily_limit' WHEN order_id IS NULL THEN 'refused'
            ELSE 'booked' END AS outcome,
       CASE WHEN valid THEN notional END AS notional,
       CASE WHEN outcome = 'booked' THEN reported_value END AS booked_value
FROM checked
LEFT JOIN (SELECT request_id, spent FROM budgets JOIN queue USING (user_id, day, turn)) USING (request_id)
