WITH required AS (
    SELECT *, unnest(['raw', 'live', 'archive', 'model', 'scaler']) AS kind
    FROM (SELECT symbol, alias, unnest(['daily', 'hourly']) AS timeframe FROM coins)
), named AS (
    SELECT *, format('{0}/{1}/{2}_inr_{1}.csv', kind, timeframe, lower(symbol)) AS by_symbol,
           format('{0}/{1}/{2}_inr_{1}.csv', kind, timeframe, alias) AS by_alias
    FROM required
), located AS (
    SELECT symbol, timeframe, kind,
           CASE WHEN kind IN ('model', 'scaler') THEN format('{0}s/{1}/{2}_INR.{0}', kind, timeframe, upper(alias))
                WHEN kind = 'archive' OR by_alias IN (SELECT path FROM stored_files)
                                     AND by_symbol NOT IN (SELECT path FROM stored_files) THEN by_alias
                ELSE by_symbol END AS path
    FROM named
)
SELECT located.*, size_bytes IS NOT NULL AS present,
       coalesce(round_even(size_bytes * 1000 / 1048576, 0) / 1000, 0) AS size_mb
FROM located LEFT JOIN stored_files USING (path)
