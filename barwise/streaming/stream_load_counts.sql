-- Deliveries per symbol: rows, distinct bar dates, date span and newest fetch time.
SELECT symbol, count(*) AS rows, count(DISTINCT CAST(bar_date AS DATE)) AS dates,
  min(CAST(bar_date AS DATE)) AS first_dt, max(CAST(bar_date AS DATE)) AS last_dt, max(fetched_at) AS last_fetched_at
FROM bar_feed GROUP BY symbol
