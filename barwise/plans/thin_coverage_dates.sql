-- Market dates where fewer than half of the tickers trading around them have a bar.
WITH spans AS (SELECT ticker_id, min(dt) AS first_dt, max(dt) AS last_dt FROM ohlcv_daily GROUP BY ticker_id),
present AS (SELECT dt, count(DISTINCT ticker_id) AS present FROM ohlcv_daily GROUP BY dt),
expected AS (
  SELECT p.dt, count(*) AS expected FROM present p JOIN spans s ON p.dt BETWEEN s.first_dt AND s.last_dt GROUP BY p.dt
)
SELECT p.dt, e.expected, p.present
FROM present p JOIN expected e ON e.dt = p.dt
WHERE p.present < 0.5 * e.expected
