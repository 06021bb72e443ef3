-- Training rows from bars as delivered by the end of each bar's own arrival day.
WITH deliveries AS (
  SELECT t.ticker_id, CAST(f.bar_date AS DATE) AS dt, f.fetched_at,
    CAST(timezone('UTC', f.fetched_at) AS DATE) AS day,
    CASE WHEN f.adj_close IS NULL OR isnan(f.adj_close) THEN 0 ELSE f.adj_close END AS price,
    CASE WHEN f.volume IS NULL OR isnan(f.volume) THEN 0 ELSE trunc(f.volume) END AS volume
  FROM bar_feed f JOIN tickers t ON t.symbol = f.symbol
),
versions AS (
  SELECT ticker_id, dt, day, arg_max(price, fetched_at) AS price, arg_max(volume, fetched_at) AS volume
  FROM deliveries GROUP BY ALL
),
arrivals AS (
  SELECT ticker_id, dt, min(day) AS arrived, arg_min(price, day) AS first_price FROM versions GROUP BY ALL
),
labelled AS (
  SELECT *, lead(first_price) OVER (PARTITION BY ticker_id ORDER BY dt) AS y_price_next FROM arrivals
),
seen AS (  -- every bar up to the current one, with its values at the end of the arrival day
  SELECT b.ticker_id, b.dt, b.y_price_next, v.dt AS other, arg_max(v.price, v.day) AS price, arg_max(v.volume, v.day) AS volume
  FROM labelled b JOIN versions v ON v.ticker_id = b.ticker_id AND v.dt <= b.dt AND v.day <= b.arrived
  GROUP BY ALL
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY ticker_id, dt ORDER BY other DESC) AS back FROM seen
)
SELECT ticker_id, dt AS asof_date,
  max(price) FILTER (back = 2) AS lag_close_1,
  avg(price) FILTER (back <= 5) AS ma_5,
  avg(price) AS ma_20,
  avg(price) FILTER (back <= 5) - avg(price) AS ma_gap,
  stddev_samp(price) AS std_20,
  max(volume) FILTER (back = 2) AS lag_vol_1,
  CASE WHEN stddev_samp(volume) > 0 THEN (max(volume) FILTER (back = 1) - avg(volume)) / stddev_samp(volume) END AS vol_z20,
  y_price_next
FROM placed WHERE back <= 20
GROUP BY ticker_id, dt, y_price_next
HAVING max(back) > 1 AND y_price_next IS NOT NULL
