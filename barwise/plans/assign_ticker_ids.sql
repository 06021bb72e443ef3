-- Ids for new universe symbols: above every existing id, increasing with position.
WITH universe AS (
  SELECT symbol, min(position) AS position
  FROM (SELECT regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS symbol, position FROM ticker_list)
  WHERE symbol IS NOT NULL AND symbol <> ''
  GROUP BY symbol
),
fresh AS (SELECT symbol, position FROM universe WHERE symbol NOT IN (SELECT symbol FROM tickers)),
new_ids AS (
  SELECT symbol, position,
    CAST(coalesce((SELECT max(ticker_id) FROM tickers), 0) + 1 + position - (SELECT min(position) FROM fresh) AS BIGINT) AS ticker_id
  FROM fresh
)
SELECT symbol, position, ticker_id FROM new_ids
