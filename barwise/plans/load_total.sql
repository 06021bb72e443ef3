-- What the daily run loading the newest delivered date attempts.
WITH params AS (SELECT max(CAST(bar_date AS DATE)) AS d FROM bar_feed),
universe AS (
  SELECT symbol, min(position) AS position
  FROM (SELECT regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS symbol, position FROM ticker_list)
  WHERE symbol IS NOT NULL AND symbol <> ''
  GROUP BY symbol
),
keys AS (
  SELECT DISTINCT f.symbol, CAST(f.bar_date AS DATE) AS dt
  FROM bar_feed f, params p
  WHERE CAST(f.bar_date AS DATE) = p.d AND f.symbol IN (SELECT symbol FROM universe)
),
stored AS (SELECT t.symbol, o.dt FROM ohlcv_daily o JOIN tickers t ON t.ticker_id = o.ticker_id),
flagged AS (
  SELECT k.symbol, k.dt, s.symbol IS NOT NULL AS is_stored
  FROM keys k LEFT JOIN stored s ON s.symbol = k.symbol AND s.dt = k.dt
)
SELECT (SELECT d + 1 FROM params) AS ds,
  count(DISTINCT symbol) AS symbols_with_rows,
  count(*) AS rows_attempted,
  count(*) FILTER (WHERE is_stored) AS existing_keys,
  count(*) - count(*) FILTER (WHERE is_stored) AS new_keys
FROM flagged
