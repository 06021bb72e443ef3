-- Upsert the latest delivery of every key of registered symbols; new ids are made of ticker and date.
WITH picked AS (
  SELECT f.symbol, CAST(f.bar_date AS DATE) AS dt, arg_max({'open': open, 'high': high, 'low': low, 'close': close, 'adj_close': adj_close, 'volume': volume}, f.fetched_at) AS m
  FROM bar_feed f GROUP BY f.symbol, CAST(f.bar_date AS DATE)
),
batch AS (
  SELECT t.ticker_id, p.dt, CASE WHEN p.m.open IS NULL OR isnan(p.m.open) THEN 0.0 ELSE p.m.open END AS open, CASE WHEN p.m.high IS NULL OR isnan(p.m.high) THEN 0.0 ELSE p.m.high END AS high, CASE WHEN p.m.low IS NULL OR isnan(p.m.low) THEN 0.0 ELSE p.m.low END AS low, CASE WHEN p.m.close IS NULL OR isnan(p.m.close) THEN 0.0 ELSE p.m.close END AS close, CASE WHEN p.m.adj_close IS NULL OR isnan(p.m.adj_close) THEN 0.0 ELSE p.m.adj_close END AS adj_close, CAST(trunc(CASE WHEN p.m.volume IS NULL OR isnan(p.m.volume) THEN 0.0 ELSE p.m.volume END) AS BIGINT) AS volume, 'yfinance' AS source
  FROM picked p JOIN tickers t ON t.symbol = p.symbol
),
merged AS (
  SELECT o.id, o.ticker_id, o.dt,
    CASE WHEN b.ticker_id IS NOT NULL THEN b.open ELSE o.open END AS open, CASE WHEN b.ticker_id IS NOT NULL THEN b.high ELSE o.high END AS high, CASE WHEN b.ticker_id IS NOT NULL THEN b.low ELSE o.low END AS low, CASE WHEN b.ticker_id IS NOT NULL THEN b.close ELSE o.close END AS close, CASE WHEN b.ticker_id IS NOT NULL THEN b.adj_close ELSE o.adj_close END AS adj_close, CASE WHEN b.ticker_id IS NOT NULL THEN b.volume ELSE o.volume END AS volume, CASE WHEN b.ticker_id IS NOT NULL THEN b.source ELSE o.source END AS source
  FROM ohlcv_daily o LEFT JOIN batch b ON b.ticker_id = o.ticker_id AND b.dt = o.dt
  UNION ALL
  SELECT NULL AS id, b.ticker_id, b.dt, b.open, b.high, b.low, b.close, b.adj_close, b.volume, b.source FROM batch b
  WHERE NOT EXISTS (SELECT 1 FROM ohlcv_daily o WHERE o.ticker_id = b.ticker_id AND o.dt = b.dt)
)
SELECT coalesce(id, 1000000000000000000 + ticker_id * 100000000 + year(dt) * 10000 + month(dt) * 100 + day(dt)) AS id,
  ticker_id, dt, open, high, low, close, adj_close, volume, source
FROM merged
