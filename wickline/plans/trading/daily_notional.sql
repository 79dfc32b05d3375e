SELECT user_id, mode, make_timestamp(epoch_us(created_at))::DATE AS trade_date, count(*) AS trade_count,
       coalesce(sum(notional_value) FILTER (isfinite(notional_value)), 0) AS notional,
       CASE WHEN mode <> 'paper' THEN greatest(1000 - notional, 0) END AS remaining
FROM trades GROUP BY 1, 2, 3
