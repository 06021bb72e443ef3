-- Columns of the four stored tables with their row counts (existing tables untouched).
WITH columns_of(table_name, ordinal, column_name, data_type) AS (VALUES
  ('tickers', 1, 'ticker_id', 'bigint'),
  ('tickers', 2, 'symbol', 'string'),
  ('tickers', 3, 'name', 'string'),
  ('tickers', 4, 'exchange', 'string'),
  ('tickers', 5, 'currency', 'string'),
  ('ohlcv_daily', 1, 'id', 'bigint'),
  ('ohlcv_daily', 2, 'ticker_id', 'bigint'),
  ('ohlcv_daily', 3, 'dt', 'date'),
  ('ohlcv_daily', 4, 'open', 'double'),
  ('ohlcv_daily', 5, 'high', 'double'),
  ('ohlcv_daily', 6, 'low', 'double'),
  ('ohlcv_daily', 7, 'close', 'double'),
  ('ohlcv_daily', 8, 'adj_close', 'double'),
  ('ohlcv_daily', 9, 'volume', 'bigint'),
  ('ohlcv_daily', 10, 'source', 'string'),
  ('training_dataset', 1, 'id', 'bigint'),
  ('training_dataset', 2, 'ticker_id', 'bigint'),
  ('training_dataset', 3, 'asof_date', 'date'),
  ('training_dataset', 4, 'lag_close_1', 'double'),
  ('training_dataset', 5, 'ma_5', 'double'),
  ('training_dataset', 6, 'ma_20', 'double'),
  ('training_dataset', 7, 'ma_gap', 'double'),
  ('training_dataset', 8, 'std_20', 'double'),
  ('training_dataset', 9, 'lag_vol_1', 'double'),
  ('training_dataset', 10, 'vol_z20', 'double'),
  ('training_dataset', 11, 'y_price_next', 'double'),
  ('training_dataset', 12, 'created_at', 'timestamp'),
  ('predictions_daily', 1, 'id', 'bigint'),
  ('predictions_daily', 2, 'ticker_id', 'bigint'),
  ('predictions_daily', 3, 'dt', 'date'),
  ('predictions_daily', 4, 'target_date', 'date'),
  ('predictions_daily', 5, 'y_pred', 'double'),
  ('predictions_daily', 6, 'model_name', 'string'),
  ('predictions_daily', 7, 'run_id', 'string'),
  ('predictions_daily', 8, 'created_at', 'timestamp')
),
counts AS (
  SELECT 'tickers' AS table_name, count(*) AS row_count FROM tickers
  UNION ALL SELECT 'ohlcv_daily' AS table_name, count(*) AS row_count FROM ohlcv_daily
  UNION ALL SELECT 'training_dataset' AS table_name, count(*) AS row_count FROM training_dataset
  UNION ALL SELECT 'predictions_daily' AS table_name, count(*) AS row_count FROM predictions_daily
)
SELECT c.table_name, CAST(c.ordinal AS INTEGER) AS ordinal, c.column_name, c.data_type, n.row_count
FROM columns_of c JOIN counts n ON n.table_name = c.table_name
