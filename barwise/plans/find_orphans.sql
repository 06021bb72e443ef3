-- Fact rows whose ticker id is unknown.
SELECT 'ohlcv_daily' AS table_name, id, ticker_id FROM ohlcv_daily WHERE ticker_id IS NULL OR ticker_id NOT IN (SELECT ticker_id FROM tickers)
UNION ALL
SELECT 'training_dataset' AS table_name, id, ticker_id FROM training_dataset WHERE ticker_id IS NULL OR ticker_id NOT IN (SELECT ticker_id FROM tickers)
UNION ALL
SELECT 'predictions_daily' AS table_name, id, ticker_id FROM predictions_daily WHERE ticker_id IS NULL OR ticker_id NOT IN (SELECT ticker_id FROM tickers)
