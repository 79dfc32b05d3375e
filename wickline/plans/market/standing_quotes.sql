-- The quote that counts at each moment, for the test exchange and for the real markets.
SELECT pair, provider = 'testnet' AS testnet, quoted_at, max(quote_id) AS quote_id, arg_max(price, quote_id) AS price,
       arg_max(provider, quote_id) AS quoted_by
FROM ${usable_quotes} GROUP BY ALL
