-- The newest delivered bar per symbol: largest date, then latest fetched_at on it.
WITH ranked AS (
  SELECT symbol, arg_max({'dt': CAST(bar_date AS DATE), 'open': CASE WHEN open IS NULL OR isnan(open) THEN 0.0 ELSE open END, 'high': CASE WHEN high IS NULL OR isnan(high) THEN 0.0 ELSE high END, 'low': CASE WHEN low IS NULL OR isnan(low) THEN 0.0 ELSE low END, 'close': CASE WHEN close IS NULL OR isnan(close) THEN 0.0 ELSE close END, 'adj_close': CASE WHEN adj_close IS NULL OR isnan(adj_close) THEN 0.0 ELSE adj_close END, 'volume': CASE WHEN volume IS NULL OR isnan(volume) THEN 0.0 ELSE volume END, 'fetched_at': fetched_at},
                         {'dt': CAST(bar_date AS DATE), 'at': fetched_at}) AS b
  FROM bar_feed GROUP BY symbol
)
SELECT symbol, b.dt AS dt, b.open AS open, b.high AS high, b.low AS low, b.close AS close, b.adj_close AS adj_close, b.volume AS volume, b.fetched_at AS fetched_at FROM ranked
