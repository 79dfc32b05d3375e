SELECT id, coin || '-INR' AS instrument, created_at, date_utc AS feature_time, open::FLOAT AS open,
       high::FLOAT AS high, low::FLOAT AS low, close::FLOAT AS close, volume::FLOAT AS volume
FROM predictions LEFT JOIN ${feature_rows} f
    ON f.instrument = coin || '-INR' AND epoch_us(created_at) - epoch_us(date_utc) BETWEEN 0 AND 604800000000
QUALIFY row_number() OVER (PARTITION BY id ORDER BY age) = 1
