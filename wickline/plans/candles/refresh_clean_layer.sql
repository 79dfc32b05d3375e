WITH named AS (
    SELECT *, regexp_extract(file, '^(.*)_inr_(hourly|daily)\.csv$', 1) AS stem,
           regexp_extract(file, '^(.*)_inr_(hourly|daily)\.csv$', 2) AS timeframe
    FROM ${raw_lines} WHERE timeframe <> ''
), owned AS (
    SELECT named.*, coins.symbol, coins.name, make_timestamp(ts * 1000000) AS moment
    FROM named LEFT JOIN coins by_alias ON by_alias.alias = lower(stem)
    JOIN coins ON coins.symbol = coalesce(by_alias.symbol, upper(stem))
    QUALIFY count(DISTINCT timeframe) OVER (PARTITION BY coins.symbol) = 2
)
SELECT symbol, timeframe, ts, symbol || '-USD' AS instrument, o AS open, h AS high, l AS low, c AS close,
       1::DOUBLE AS volume,
       if(timeframe = 'daily', strftime(moment, '%Y-%m-%d'), strftime(moment, '%Y-%m-%d %H:%M:%S+00:00')) AS date_utc,
       if(timeframe = 'daily', NULL, strftime(moment + INTERVAL 330 MINUTE, '%Y-%m-%d %H:%M:%S+05:30')) AS date_ist,
       name
FROM owned WHERE priced AND ts IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY symbol, timeframe, ts)
