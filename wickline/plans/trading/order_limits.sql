WITH RECURSIVE queue AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, mode, day ORDER BY request_id) AS turn
    FROM ${quoted_orders}
    WHERE endpoint = 'order' AND confirm_live AND user_id <> '' AND side IN ('buy', 'sell') AND quantity > 0
      AND mode IN ('live', 'testnet') AND price IS NOT NULL
), budgets AS (
    SELECT user_id, mode, day, turn, opening AS spent FROM queue WHERE turn = 1
    UNION ALL
    SELECT user_id, mode, day, turn + 1, if(notional > 250 OR spent + notional > 1000, spent, spent + notional)
    FROM budgets JOIN queue USING (user_id, mode, day, turn)
)
SELECT request_id, user_id, mode, notional,
       CASE WHEN notional > 250 THEN 'order_limit' WHEN spent + notional > 1000 THEN 'daily_limit'
            ELSE 'accepted' END AS decision,
       if(decision = 'accepted', spent + notional, spent) AS spent_after
FROM budgets JOIN queue USING (user_id, mode, day, turn)
