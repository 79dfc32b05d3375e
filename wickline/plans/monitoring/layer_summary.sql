SELECT regexp_replace(path, '/?[^/]*$', '') AS folder, count(*) AS files, sum(n)::BIGINT AS row_count,
       coalesce(sum(size_bytes), 0) / 1048576 AS size_mb
FROM (
    SELECT path, count(*) AS n FROM (SELECT path FROM raw_candles UNION ALL SELECT path FROM stored_candles) GROUP BY 1
) LEFT JOIN stored_files USING (path) GROUP BY folder
