-- Feed rows of registered symbols as stored-bar rows, repeats kept.
SELECT t.ticker_id, CAST(f.bar_date AS DATE) AS dt, CASE WHEN f.open IS NULL OR isnan(f.open) THEN 0.0 ELSE f.open END AS open, CASE WHEN f.high IS NULL OR isnan(f.high) THEN 0.0 ELSE f.high END AS high, CASE WHEN f.low IS NULL OR isnan(f.low) THEN 0.0 ELSE f.low END AS low, CASE WHEN f.close IS NULL OR isnan(f.close) THEN 0.0 ELSE f.close END AS close, CASE WHEN f.adj_close IS NULL OR isnan(f.adj_close) THEN 0.0 ELSE f.adj_close END AS adj_close, CAST(trunc(CASE WHEN f.volume IS NULL OR isnan(f.volume) THEN 0.0 ELSE f.volume END) AS BIGINT) AS volume, 'yfinance' AS source
FROM bar_feed f JOIN tickers t ON t.symbol = f.symbol
