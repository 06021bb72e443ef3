-- Rows before and after removing tickers no longer in the universe.
WITH universe AS (
  SELECT symbol, min(position) AS position
  FROM (SELECT regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS symbol, position FROM ticker_list)
  WHERE symbol IS NOT NULL AND symbol <> ''
  GROUP BY symbol
),
removed AS (SELECT ticker_id FROM tickers WHERE symbol NOT IN (SELECT symbol FROM universe))
SELECT 'tickers' AS table_name, (SELECT count(*) FROM tickers) AS rows_before,
  (SELECT count(*) FROM tickers WHERE ticker_id NOT IN (SELECT ticker_id FROM removed)) AS rows_after
UNION ALL
SELECT 'ohlcv_daily', (SELECT count(*) FROM ohlcv_daily),
  (SELECT count(*) FROM ohlcv_daily WHERE ticker_id IS NULL OR ticker_id NOT IN (SELECT ticker_id FROM removed))
UNION ALL
SELECT 'training_dataset', (SELECT count(*) FROM training_dataset),
  (SELECT count(*) FROM training_dataset WHERE ticker_id IS NULL OR ticker_id NOT IN (SELECT ticker_id FROM removed))
UNION ALL
SELECT 'predictions_daily', (SELECT count(*) FROM predictions_daily),
  (SELECT count(*) FROM predictions_daily WHERE ticker_id IS NULL OR ticker_id NOT IN (SELECT ticker_id FROM removed))
