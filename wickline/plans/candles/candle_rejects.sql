WITH judged AS (
    SELECT *, CASE WHEN ts IS NULL THEN 'bad_timestamp' WHEN o + h + l + c IS NULL THEN 'bad_price'
                   WHEN NOT priced THEN 'below_floor' END AS fault
    FROM ${raw_lines}
)
SELECT seq, path, ts, coalesce(fault, 'superseded') AS reason,
       CASE WHEN fault IS NULL THEN max(seq) OVER (PARTITION BY path, ts, fault) END AS kept_seq
FROM judged QUALIFY fault IS NOT NULL OR seq < kept_seq
