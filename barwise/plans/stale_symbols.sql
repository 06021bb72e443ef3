-- Universe symbols whose newest stored or delivered bar is over 5 days old, as of the newest delivery.
WITH params AS (SELECT max(CAST(bar_date AS DATE)) AS as_of FROM bar_feed),
universe AS (
  SELECT symbol, min(position) AS position
  FROM (SELECT regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS symbol, position FROM ticker_list)
  WHERE symbol IS NOT NULL AND symbol <> ''
  GROUP BY symbol
),
stored AS (SELECT t.symbol, max(o.dt) AS last_stored_dt FROM ohlcv_daily o JOIN tickers t ON t.ticker_id = o.ticker_id GROUP BY t.symbol),
delivered AS (SELECT symbol, max(CAST(bar_date AS DATE)) AS last_delivered_dt FROM bar_feed GROUP BY symbol),
aged AS (
  SELECT u.symbol, s.last_stored_dt, d.last_delivered_dt,
    CAST(p.as_of - greatest(s.last_stored_dt, d.last_delivered_dt) AS INTEGER) AS age_days
  FROM universe u LEFT JOIN stored s ON s.symbol = u.symbol LEFT JOIN delivered d ON d.symbol = u.symbol, params p
)
SELECT * FROM aged WHERE age_days IS NULL OR age_days > 5
