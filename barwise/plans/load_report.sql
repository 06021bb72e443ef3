-- What a backfill as of the newest delivered date (3 years) does per universe symbol.
WITH params AS (SELECT max(CAST(bar_date AS DATE)) AS as_of FROM bar_feed),
universe AS (
  SELECT symbol, min(position) AS position
  FROM (SELECT regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS symbol, position FROM ticker_list)
  WHERE symbol IS NOT NULL AND symbol <> ''
  GROUP BY symbol
),
skipped AS (SELECT DISTINCT t.symbol FROM tickers t JOIN ohlcv_daily o ON o.ticker_id = t.ticker_id),
dated AS (
  SELECT f.symbol, count(DISTINCT CAST(f.bar_date AS DATE)) AS n,
         min(CAST(f.bar_date AS DATE)) AS first_dt, max(CAST(f.bar_date AS DATE)) AS last_dt
  FROM bar_feed f, params p
  WHERE CAST(f.bar_date AS DATE) BETWEEN p.as_of - 1095 AND p.as_of
  GROUP BY f.symbol
)
SELECT u.symbol,
  CASE WHEN s.symbol IS NOT NULL THEN 'skipped' WHEN d.n > 0 THEN 'loaded' ELSE 'empty' END AS status,
  CAST(CASE WHEN s.symbol IS NULL AND d.n > 0 THEN d.n ELSE 0 END AS BIGINT) AS rows,
  CASE WHEN s.symbol IS NULL AND d.n > 0 THEN d.first_dt END AS first_dt,
  CASE WHEN s.symbol IS NULL AND d.n > 0 THEN d.last_dt END AS last_dt
FROM universe u LEFT JOIN skipped s ON s.symbol = u.symbol LEFT JOIN dated d ON d.symbol = u.symbol
