-- Null counts of every required column.
SELECT 'tickers' AS table_name, 'ticker_id' AS column_name, count(*) FILTER (WHERE ticker_id IS NULL) AS null_rows FROM tickers
UNION ALL
SELECT 'tickers' AS table_name, 'symbol' AS column_name, count(*) FILTER (WHERE symbol IS NULL) AS null_rows FROM tickers
UNION ALL
SELECT 'ohlcv_daily' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows FROM ohlcv_daily
UNION ALL
SELECT 'ohlcv_daily' AS table_name, 'ticker_id' AS column_name, count(*) FILTER (WHERE ticker_id IS NULL) AS null_rows FROM ohlcv_daily
UNION ALL
SELECT 'ohlcv_daily' AS table_name, 'dt' AS column_name, count(*) FILTER (WHERE dt IS NULL) AS null_rows FROM ohlcv_daily
UNION ALL
SELECT 'training_dataset' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows FROM training_dataset
UNION ALL
SELECT 'training_dataset' AS table_name, 'ticker_id' AS column_name, count(*) FILTER (WHERE ticker_id IS NULL) AS null_rows FROM training_dataset
UNION ALL
SELECT 'training_dataset' AS table_name, 'asof_date' AS column_name, count(*) FILTER (WHERE asof_date IS NULL) AS null_rows FROM training_dataset
UNION ALL
SELECT 'training_dataset' AS table_name, 'y_price_next' AS column_name, count(*) FILTER (WHERE y_price_next IS NULL) AS null_rows FROM training_dataset
UNION ALL
SELECT 'predictions_daily' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows FROM predictions_daily
UNION ALL
SELECT 'predictions_daily' AS table_name, 'ticker_id' AS column_name, count(*) FILTER (WHERE ticker_id IS NULL) AS null_rows FROM predictions_daily
UNION ALL
SELECT 'predictions_daily' AS table_name, 'dt' AS column_name, count(*) FILTER (WHERE dt IS NULL) AS null_rows FROM predictions_daily
UNION ALL
SELECT 'predictions_daily' AS table_name, 'target_date' AS column_name, count(*) FILTER (WHERE target_date IS NULL) AS null_rows FROM predictions_daily
UNION ALL
SELECT 'predictions_daily' AS table_name, 'y_pred' AS column_name, count(*) FILTER (WHERE y_pred IS NULL) AS null_rows FROM predictions_daily
