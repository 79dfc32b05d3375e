-- The sample lines of every distinct scrape.
WITH lines AS (
    SELECT instance, scraped_at, unnest(string_split(body, chr(10))) AS line,
           generate_subscripts(string_split(body, chr(10)), 1)::INT AS line_no
    FROM (SELECT DISTINCT * FROM metric_scrapes)
), matched AS (
    SELECT *, regexp_extract(line, '^\s*([a-zA-Z_:][a-zA-Z0-9_:]*)(?:\{([^}]*)\})?\s+(\S+)\s*$', ['n', 'l', 'v']) AS m
    FROM lines
)
SELECT instance, scraped_at, line_no, m.n AS name, coalesce(m.l, '') AS labels, NUMBER(m.v) AS value,
       list_reverse(regexp_extract_all(labels, '([a-zA-Z_][a-zA-Z0-9_]*)="([^"]*)"', 1)) AS label_keys,
       list_reverse(regexp_extract_all(labels, '([a-zA-Z_][a-zA-Z0-9_]*)="([^"]*)"', 2)) AS label_values
FROM matched WHERE value IS NOT NULL
