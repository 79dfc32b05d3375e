SELECT instance, scraped_at, line_no, name,
       map_from_entries([(k, label_values[list_position(label_keys, k)]) FOR k IN list_distinct(label_keys)]) AS labels,
       value
FROM ${sample_lines}
