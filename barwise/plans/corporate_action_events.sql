-- Dividend and split events per symbol and ex-date, from the latest delivery of each bar.
WITH latest AS (
  SELECT symbol, CAST(bar_date AS DATE) AS dt,
    arg_max({'dividends': dividends, 'stock_splits': stock_splits}, fetched_at) AS a,
    count(*) AS deliveries, max(fetched_at) AS last_fetched_at
  FROM bar_feed GROUP BY symbol, CAST(bar_date AS DATE)
)
SELECT symbol, dt, a.dividends AS dividends, a.stock_splits AS stock_splits, deliveries, last_fetched_at
FROM latest
WHERE (a.dividends IS NOT NULL AND NOT isnan(a.dividends) AND a.dividends <> 0)
   OR (a.stock_splits IS NOT NULL AND NOT isnan(a.stock_splits) AND a.stock_splits <> 0)
