-- Feed rows of universe symbols dated in the 30 days up to the newest delivered date.
WITH params AS (SELECT max(CAST(bar_date AS DATE)) + 1 AS window_end FROM bar_feed),
universe AS (
  SELECT symbol, min(position) AS position
  FROM (SELECT regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS symbol, position FROM ticker_list)
  WHERE symbol IS NOT NULL AND symbol <> ''
  GROUP BY symbol
)
SELECT f.* FROM bar_feed f, params p
WHERE CAST(f.bar_date AS DATE) >= p.window_end - 30 AND CAST(f.bar_date AS DATE) < p.window_end
  AND f.symbol IN (SELECT symbol FROM universe)
