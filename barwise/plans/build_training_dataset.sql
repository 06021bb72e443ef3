-- Full rebuild upserted into the training table; new rows stamped midnight UTC after the newest bar.
WITH places AS (
  SELECT ticker_id, dt, adj_close AS price, CAST(volume AS DOUBLE) AS traded,
    row_number() OVER (PARTITION BY ticker_id ORDER BY dt) AS place
  FROM ohlcv_daily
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
  WHERE lag_close_1 + ma_20 + y_price_next IS NOT NULL
)
SELECT coalesce(r.ticker_id, s.ticker_id) AS ticker_id, coalesce(r.asof_date, s.asof_date) AS asof_date,
  CASE WHEN r.ticker_id IS NOT NULL THEN r.lag_close_1 ELSE s.lag_close_1 END AS lag_close_1, CASE WHEN r.ticker_id IS NOT NULL THEN r.ma_5 ELSE s.ma_5 END AS ma_5, CASE WHEN r.ticker_id IS NOT NULL THEN r.ma_20 ELSE s.ma_20 END AS ma_20, CASE WHEN r.ticker_id IS NOT NULL THEN r.ma_gap ELSE s.ma_gap END AS ma_gap, CASE WHEN r.ticker_id IS NOT NULL THEN r.std_20 ELSE s.std_20 END AS std_20, CASE WHEN r.ticker_id IS NOT NULL THEN r.lag_vol_1 ELSE s.lag_vol_1 END AS lag_vol_1, CASE WHEN r.ticker_id IS NOT NULL THEN r.vol_z20 ELSE s.vol_z20 END AS vol_z20, CASE WHEN r.ticker_id IS NOT NULL THEN r.y_price_next ELSE s.y_price_next END AS y_price_next,
  CASE WHEN s.ticker_id IS NOT NULL THEN s.created_at ELSE CAST(timezone('UTC', CAST((SELECT max(dt) FROM ohlcv_daily) + 1 AS TIMESTAMP)) AS TIMESTAMPTZ) END AS created_at
FROM training_dataset s FULL OUTER JOIN rebuilt r ON r.ticker_id = s.ticker_id AND r.asof_date = s.asof_date
