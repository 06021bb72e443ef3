-- Close and adjusted-close returns per ticker in date order, with the gap in days.
SELECT ticker_id, dt,
  close / NULLIF(lag(close) OVER w, 0) - 1 AS close_return,
  adj_close / NULLIF(lag(adj_close) OVER w, 0) - 1 AS adj_return,
  CAST(dt - lag(dt) OVER w AS INTEGER) AS gap_days
FROM ohlcv_daily
WINDOW w AS (PARTITION BY ticker_id ORDER BY dt)
