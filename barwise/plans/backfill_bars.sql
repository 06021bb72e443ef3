-- Backfill as of the newest delivered date: register, then load 3 x 365 days for tickers without bars.
WITH params AS (SELECT max(CAST(bar_date AS DATE)) AS as_of FROM bar_feed),
universe AS (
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
),
registered AS (SELECT ticker_id, symbol FROM tickers UNION ALL SELECT ticker_id, symbol FROM new_ids),
targets AS (
  SELECT r.ticker_id, r.symbol FROM universe u JOIN registered r ON r.symbol = u.symbol
  WHERE r.ticker_id NOT IN (SELECT ticker_id FROM ohlcv_daily)
),
earliest AS (
  SELECT f.symbol, CAST(f.bar_date AS DATE) AS dt, arg_min({'open': open, 'high': high, 'low': low, 'close': close, 'adj_close': adj_close, 'volume': volume}, f.fetched_at) AS m
  FROM bar_feed f, params p
  WHERE CAST(f.bar_date AS DATE) BETWEEN p.as_of - 1095 AND p.as_of AND f.symbol IN (SELECT symbol FROM targets)
  GROUP BY f.symbol, CAST(f.bar_date AS DATE)
),
batch AS (
  SELECT t.ticker_id, e.dt, CASE WHEN e.m.open IS NULL OR isnan(e.m.open) THEN 0.0 ELSE e.m.open END AS open, CASE WHEN e.m.high IS NULL OR isnan(e.m.high) THEN 0.0 ELSE e.m.high END AS high, CASE WHEN e.m.low IS NULL OR isnan(e.m.low) THEN 0.0 ELSE e.m.low END AS low, CASE WHEN e.m.close IS NULL OR isnan(e.m.close) THEN 0.0 ELSE e.m.close END AS close, CASE WHEN e.m.adj_close IS NULL OR isnan(e.m.adj_close) THEN 0.0 ELSE e.m.adj_close END AS adj_close, CAST(trunc(CASE WHEN e.m.volume IS NULL OR isnan(e.m.volume) THEN 0.0 ELSE e.m.volume END) AS BIGINT) AS volume, 'yfinance' AS source
  FROM earliest e JOIN targets t ON t.symbol = e.symbol
),
bars AS (SELECT ticker_id, dt, open, high, low, close, adj_close, volume, source FROM ohlcv_daily UNION ALL SELECT ticker_id, dt, open, high, low, close, adj_close, volume, source FROM batch)
SELECT r.symbol, b.* FROM bars b JOIN registered r ON r.ticker_id = b.ticker_id
