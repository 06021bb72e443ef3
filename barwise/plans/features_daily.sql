-- The seven features of every stored bar, newest included.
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
)
SELECT ticker_id, dt, lag_close_1, ma_5, ma_20, ma_5 - ma_20 AS ma_gap, std_20, lag_vol_1,
    CASE WHEN spread <> 0 THEN (traded - usual) / spread END AS vol_z20
FROM gathered
