WITH named AS (
    SELECT path, string_split(path, '/')[-1] AS file, string_split(file, '_')[1] AS word,
           replace(regexp_replace(file, '(_hourly|_daily)?\.csv$', ''), '_inr', '') AS stem
    FROM stored_files WHERE path LIKE '%.csv'
)
SELECT path, stem, coalesce(coins.symbol, upper(stem)) AS symbol,
       coalesce(coins.symbol, upper(stem)) IN (SELECT symbol FROM coins) AS registered,
       upper(word[:1]) || lower(word[2:]) AS label,
       upper(regexp_replace(file[:-5], '(?i)_(daily|hourly)$', '')) AS model_name
FROM named LEFT JOIN coins ON alias = lower(stem)
