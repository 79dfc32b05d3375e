-- The distinct quotes that gave a price.
SELECT DISTINCT * FROM quotes WHERE isfinite(price) AND price > 0
