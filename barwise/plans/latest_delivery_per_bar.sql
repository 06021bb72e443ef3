-- The latest delivery of every bar, raw, with delivery counts.
WITH g AS (
  SELECT symbol, CAST(bar_date AS DATE) AS dt, arg_max({'open': open, 'high': high, 'low': low, 'close': close, 'adj_close': adj_close, 'volume': volume}, fetched_at) AS m,
    count(*) AS deliveries, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
  FROM bar_feed GROUP BY symbol, CAST(bar_date AS DATE)
)
SELECT symbol, dt, m.open AS open, m.high AS high, m.low AS low, m.close AS close, m.adj_close AS adj_close, m.volume AS volume, deliveries, first_fetched_at, last_fetched_at FROM g
