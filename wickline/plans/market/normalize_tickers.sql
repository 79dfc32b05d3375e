WITH entries AS ${ticker_entries}
SELECT response_id, position, pair, false AS renamed, provider, price FROM entries
UNION ALL
SELECT response_id, position, symbol || 'USDT', true, provider, price
FROM entries JOIN coins ON nested AND pair = exchange_symbol || 'USDT'
QUALIFY position = min(position) OVER (PARTITION BY response_id, symbol)
