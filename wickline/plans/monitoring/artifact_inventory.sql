SELECT regexp_extract(path, '^((models|scalers|predictions|metrics)/(daily|hourly))/', 1) AS folder,
       count(*) FILTER (path NOT LIKE '%/%/%/%') AS files,
       round_even(coalesce(sum(size_bytes) FILTER (path NOT LIKE '%/%/%/%'), 0) * 1000 / 1048576, 0) / 1000 AS size_mb
FROM stored_files WHERE folder <> '' GROUP BY folder
