-- Exponential averages, their convergence and relative strength, one bar of every ticker a step.
WITH RECURSIVE prices AS (
  SELECT ticker_id, dt, adj_close AS price, row_number() OVER (PARTITION BY ticker_id ORDER BY dt) AS n
  FROM ohlcv_daily WHERE adj_close IS NOT NULL AND NOT isnan(adj_close)
),
changes AS (
  SELECT *, price - lag(price) OVER (PARTITION BY ticker_id ORDER BY n) AS change FROM prices
),
steps AS (
  SELECT ticker_id, dt, n, price AS ema_12, price AS ema_26, CAST(0 AS DOUBLE) AS macd_signal,
    CAST(NULL AS DOUBLE) AS gain, CAST(NULL AS DOUBLE) AS loss
  FROM changes WHERE n = 1
  UNION ALL
  SELECT ticker_id, dt, n, ema_12, ema_26, macd_signal + (ema_12 - ema_26 - macd_signal) * 2 / 10, gain, loss
  FROM (
    SELECT c.ticker_id, c.dt, c.n, s.macd_signal,
      s.ema_12 + (c.price - s.ema_12) * 2 / 13 AS ema_12,
      s.ema_26 + (c.price - s.ema_26) * 2 / 27 AS ema_26,
      coalesce(s.gain + (greatest(c.change, 0) - s.gain) / 14, greatest(c.change, 0)) AS gain,
      coalesce(s.loss + (greatest(-c.change, 0) - s.loss) / 14, greatest(-c.change, 0)) AS loss
    FROM steps s JOIN changes c ON c.ticker_id = s.ticker_id AND c.n = s.n + 1
  )
)
SELECT ticker_id, dt, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal,
  CASE WHEN gain + loss > 0 THEN 100 * gain / (gain + loss) END AS rsi_14
FROM steps
