-- The ticker id of every universe symbol by exact match.
WITH universe AS (
  SELECT symbol, min(position) AS position
  FROM (SELECT regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS symbol, position FROM ticker_list)
  WHERE symbol IS NOT NULL AND symbol <> ''
  GROUP BY symbol
)
SELECT u.symbol, t.ticker_id FROM universe u LEFT JOIN tickers t ON t.symbol = u.symbol
