-- Insert the earliest delivery of every unstored key of registered symbols.
WITH picked AS (
  SELECT f.symbol, CAST(f.bar_date AS DATE) AS dt, arg_min({'open': open, 'high': high, 'low': low, 'close': close, 'adj_close': adj_close, 'volume': volume}, f.fetched_at) AS m
  FROM bar_feed f GROUP BY f.symbol, CAST(f.bar_date AS DATE)
),
batch AS (
  SELECT t.ticker_id, p.dt, CASE WHEN p.m.open IS NULL OR isnan(p.m.open) THEN 0.0 ELSE p.m.open END AS open, CASE WHEN p.m.high IS NULL OR isnan(p.m.high) THEN 0.0 ELSE p.m.high END AS high, CASE WHEN p.m.low IS NULL OR isnan(p.m.low) THEN 0.0 ELSE p.m.low END AS low, CASE WHEN p.m.close IS NULL OR isnan(p.m.close) THEN 0.0 ELSE p.m.close END AS close, CASE WHEN p.m.adj_close IS NULL OR isnan(p.m.adj_close) THEN 0.0 ELSE p.m.adj_close END AS adj_close, CAST(trunc(CASE WHEN p.m.volume IS NULL OR isnan(p.m.volume) THEN 0.0 ELSE p.m.volume END) AS BIGINT) AS volume, 'yfinance' AS source
  FROM picked p JOIN tickers t ON t.symbol = p.symbol
)
SELECT ticker_id, dt, open, high, low, close, adj_close, volume, source FROM ohlcv_daily
UNION ALL
SELECT ticker_id, dt, open, high, low, close, adj_close, volume, source FROM batch b WHERE NOT EXISTS (SELECT 1 FROM ohlcv_daily o WHERE o.ticker_id = b.ticker_id AND o.dt = b.dt)
