SELECT id, coin, regexp_replace(format('{:,.2f}', abs(current_price)), '0$', '') AS previous_text,
       regexp_replace(format('{:,.2f}', abs(predicted_price)), '0$', '') AS predicted_text,
       'The price of ' || name || ' is predicted to move from ' || previous_text || ' to ' || predicted_text
           || '. WARNING: Crypto trading involves high risk. This is not financial advice.' AS summary
FROM predictions JOIN coins ON coin = symbol
WHERE current_price >= 0 AND current_price < 1e12 AND predicted_price >= 0 AND predicted_price < 1e12
  AND isfinite(current_price) AND isfinite(predicted_price)
