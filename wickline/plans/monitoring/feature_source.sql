SELECT * EXCLUDE (age) FROM ${feature_rows} WHERE age <= 500
