-- Daily upsert, then the training rows of every ticker with a changed bar are rebuilt.
WITH params AS (SELECT (SELECT max(CAST(bar_date AS DATE)) FROM bar_feed) AS first_dt, (SELECT max(CAST(bar_date AS DATE)) FROM bar_feed) AS last_dt),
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
latest AS (
  SELECT f.symbol, CAST(f.bar_date AS DATE) AS dt, arg_max({'open': open, 'high': high, 'low': low, 'close': close, 'adj_close': adj_close, 'volume': volume}, f.fetched_at) AS m
  FROM bar_feed f, params p
  WHERE CAST(f.bar_date AS DATE) BETWEEN p.first_dt AND p.last_dt AND f.symbol IN (SELECT symbol FROM universe)
  GROUP BY f.symbol, CAST(f.bar_date AS DATE)
),
batch AS (
  SELECT r.ticker_id, l.dt, CASE WHEN l.m.open IS NULL OR isnan(l.m.open) THEN 0.0 ELSE l.m.open END AS open, CASE WHEN l.m.high IS NULL OR isnan(l.m.high) THEN 0.0 ELSE l.m.high END AS high, CASE WHEN l.m.low IS NULL OR isnan(l.m.low) THEN 0.0 ELSE l.m.low END AS low, CASE WHEN l.m.close IS NULL OR isnan(l.m.close) THEN 0.0 ELSE l.m.close END AS close, CASE WHEN l.m.adj_close IS NULL OR isnan(l.m.adj_close) THEN 0.0 ELSE l.m.adj_close END AS adj_close, CAST(trunc(CASE WHEN l.m.volume IS NULL OR isnan(l.m.volume) THEN 0.0 ELSE l.m.volume END) AS BIGINT) AS volume, 'yfinance' AS source
  FROM latest l JOIN registered r ON r.symbol = l.symbol
),
merged AS (
  SELECT o.id, o.ticker_id, o.dt,
    CASE WHEN b.ticker_id IS NOT NULL THEN b.open ELSE o.open END AS open, CASE WHEN b.ticker_id IS NOT NULL THEN b.high ELSE o.high END AS high, CASE WHEN b.ticker_id IS NOT NULL THEN b.low ELSE o.low END AS low, CASE WHEN b.ticker_id IS NOT NULL THEN b.close ELSE o.close END AS close, CASE WHEN b.ticker_id IS NOT NULL THEN b.adj_close ELSE o.adj_close END AS adj_close, CASE WHEN b.ticker_id IS NOT NULL THEN b.volume ELSE o.volume END AS volume, CASE WHEN b.ticker_id IS NOT NULL THEN b.source ELSE o.source END AS source
  FROM ohlcv_daily o LEFT JOIN batch b ON b.ticker_id = o.ticker_id AND b.dt = o.dt
  UNION ALL
  SELECT NULL AS id, b.ticker_id, b.dt, b.open, b.high, b.low, b.close, b.adj_close, b.volume, b.source FROM batch b
  WHERE NOT EXISTS (SELECT 1 FROM ohlcv_daily o WHERE o.ticker_id = b.ticker_id AND o.dt = b.dt)
),
bars_after AS (SELECT ticker_id, dt, adj_close, volume FROM merged),
places AS (
  SELECT ticker_id, dt, adj_close AS price, CAST(volume AS DOUBLE) AS traded,
    row_number() OVER (PARTITION BY ticker_id ORDER BY dt) AS place
  FROM bars_after
),
gathered AS (  -- each bar with those up to 19 places before it and the next one
  SELECT bar.ticker_id, bar.dt, bar.traded,
    max(near.price) FILTER (near.place = bar.place - 1) AS lag_close_1,
    max(near.traded) FILTER (near.place = bar.place - 1) AS lag_vol_1,
    max(near.price) FILTER (near.place = bar.place + 1) AS y_price_next,
    avg(near.price) FILTER (near.place BETWEEN bar.place - 4 AND bar.place) AS ma_5,
    avg(near.price) FILTER (near.place <= bar.place) AS ma_20,
    stddev_samp(near.price) FILTER (near.place <= bar.place) AS std_20,
    avg(near.traded) FILTER (near.place <= bar.place) AS usual,
    stddev_samp(near.traded) FILTER (near.place <= bar.place) AS spread
  FROM places bar JOIN places near ON near.ticker_id = bar.ticker_id AND near.place BETWEEN bar.place - 19 AND bar.place + 1
  GROUP BY bar.ticker_id, bar.dt, bar.traded, bar.place
),
rebuilt AS (
  SELECT ticker_id, dt AS asof_date, lag_close_1, ma_5, ma_20, ma_5 - ma_20 AS ma_gap, std_20, lag_vol_1,
    CASE WHEN spread <> 0 THEN (traded - usual) / spread END AS vol_z20, y_price_next
  FROM gathered
  WHERE lag_close_1 + ma_20 + y_price_next IS NOT NULL AND ticker_id IN (
    SELECT b.ticker_id FROM batch b LEFT JOIN ohlcv_daily o ON o.ticker_id = b.ticker_id AND o.dt = b.dt
    WHERE o.id IS NULL OR (b.open, b.high, b.low, b.close, b.adj_close, b.volume) IS DISTINCT FROM (o.open, o.high, o.low, o.close, o.adj_close, o.volume)
  )
)
SELECT coalesce(r.ticker_id, s.ticker_id) AS ticker_id, coalesce(r.asof_date, s.asof_date) AS asof_date,
  CASE WHEN r.ticker_id IS NOT NULL THEN r.lag_close_1 ELSE s.lag_close_1 END AS lag_close_1, CASE WHEN r.ticker_id IS NOT NULL THEN r.ma_5 ELSE s.ma_5 END AS ma_5, CASE WHEN r.ticker_id IS NOT NULL THEN r.ma_20 ELSE s.ma_20 END AS ma_20, CASE WHEN r.ticker_id IS NOT NULL THEN r.ma_gap ELSE s.ma_gap END AS ma_gap, CASE WHEN r.ticker_id IS NOT NULL THEN r.std_20 ELSE s.std_20 END AS std_20, CASE WHEN r.ticker_id IS NOT NULL THEN r.lag_vol_1 ELSE s.lag_vol_1 END AS lag_vol_1, CASE WHEN r.ticker_id IS NOT NULL THEN r.vol_z20 ELSE s.vol_z20 END AS vol_z20, CASE WHEN r.ticker_id IS NOT NULL THEN r.y_price_next ELSE s.y_price_next END AS y_price_next,
  CASE WHEN s.ticker_id IS NOT NULL THEN s.created_at ELSE CAST(timezone('UTC', CAST((SELECT max(CAST(bar_date AS DATE)) + 1 FROM bar_feed) AS TIMESTAMP)) AS TIMESTAMPTZ) END AS created_at
FROM training_dataset s FULL OUTER JOIN rebuilt r ON r.ticker_id = s.ticker_id AND r.asof_date = s.asof_date
