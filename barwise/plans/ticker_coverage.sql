-- Per ticker: bars, span, zero closes and market dates missed inside its span (brute force).
WITH dates AS (SELECT DISTINCT dt FROM ohlcv_daily),
per AS (
  SELECT ticker_id, count(*) AS bars, min(dt) AS first_dt, max(dt) AS last_dt,
         count(*) FILTER (WHERE close = 0) AS zero_close_bars
  FROM ohlcv_daily GROUP BY ticker_id
),
own AS (SELECT DISTINCT ticker_id, dt FROM ohlcv_daily),
missing AS (
  SELECT p.ticker_id, count(*) FILTER (WHERE o.dt IS NULL) AS missing_dates
  FROM per p JOIN dates d ON d.dt BETWEEN p.first_dt AND p.last_dt
  LEFT JOIN own o ON o.ticker_id = p.ticker_id AND o.dt = d.dt
  GROUP BY p.ticker_id
)
SELECT t.ticker_id, t.symbol, coalesce(p.bars, 0) AS bars, p.first_dt, p.last_dt,
  coalesce(p.zero_close_bars, 0) AS zero_close_bars, coalesce(m.missing_dates, 0) AS missing_dates
FROM tickers t LEFT JOIN per p ON p.ticker_id = t.ticker_id LEFT JOIN missing m ON m.ticker_id = t.ticker_id
