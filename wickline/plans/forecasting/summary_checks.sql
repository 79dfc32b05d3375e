WITH checked AS (
    SELECT response_id, symbol, lower(coalesce(CASE WHEN http_status = 200 THEN body END, '')) AS text,
           list_sort(list_distinct([lower(p) FOR p IN coalesce(required_phrases, []) IF p <> ''])) AS phrases,
           [p FOR p IN phrases IF NOT contains(text, p)] AS absent
    FROM api_responses JOIN coins ON subject = symbol WHERE kind = 'summary'
)
SELECT response_id, symbol, len(phrases)::INT AS phrase_count, coalesce(array_to_string(absent, ';'), '') AS missing,
       len(absent) = 0 AS passed
FROM checked
