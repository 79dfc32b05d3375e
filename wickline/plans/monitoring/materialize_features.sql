SELECT instrument, date_utc, open::FLOAT AS open, high::FLOAT AS high, low::FLOAT AS low, close::FLOAT AS close,
       volume::FLOAT AS volume, min(date_utc) OVER () AS window_start, max(date_utc) OVER () AS window_end
FROM ${feature_rows} WHERE age <= 500 QUALIFY age = 1
