-- Key values held by more than one row, per key of the stored tables and the feed.
SELECT 'tickers.ticker_id' AS check_name, concat_ws('|', CAST(ticker_id AS VARCHAR)) AS key_text, count(*) AS copies FROM (SELECT ticker_id FROM tickers) WHERE ticker_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'tickers.symbol' AS check_name, concat_ws('|', CAST(symbol AS VARCHAR)) AS key_text, count(*) AS copies FROM (SELECT symbol FROM tickers) WHERE symbol IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'ohlcv_daily.id' AS check_name, concat_ws('|', CAST(id AS VARCHAR)) AS key_text, count(*) AS copies FROM (SELECT id FROM ohlcv_daily) WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'ohlcv_daily.ticker_id_dt' AS check_name, concat_ws('|', CAST(ticker_id AS VARCHAR), CAST(dt AS VARCHAR)) AS key_text, count(*) AS copies FROM (SELECT ticker_id, dt FROM ohlcv_daily) WHERE ticker_id IS NOT NULL AND dt IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'training_dataset.id' AS check_name, concat_ws('|', CAST(id AS VARCHAR)) AS key_text, count(*) AS copies FROM (SELECT id FROM training_dataset) WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'training_dataset.ticker_id_asof_date' AS check_name, concat_ws('|', CAST(ticker_id AS VARCHAR), CAST(asof_date AS VARCHAR)) AS key_text, count(*) AS copies FROM (SELECT ticker_id, asof_date FROM training_dataset) WHERE ticker_id IS NOT NULL AND asof_date IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'predictions_daily.id' AS check_name, concat_ws('|', CAST(id AS VARCHAR)) AS key_text, count(*) AS copies FROM (SELECT id FROM predictions_daily) WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'predictions_daily.ticker_id_target_date_model_name' AS check_name, concat_ws('|', CAST(ticker_id AS VARCHAR), CAST(target_date AS VARCHAR), CAST(model_name AS VARCHAR)) AS key_text, count(*) AS copies FROM (SELECT ticker_id, target_date, model_name FROM predictions_daily) WHERE ticker_id IS NOT NULL AND target_date IS NOT NULL AND model_name IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'bar_feed.symbol_date' AS check_name, concat_ws('|', CAST(symbol AS VARCHAR), CAST(dt AS VARCHAR)) AS key_text, count(*) AS copies FROM (SELECT symbol, dt FROM (SELECT symbol, CAST(bar_date AS DATE) AS dt FROM bar_feed)) WHERE symbol IS NOT NULL AND dt IS NOT NULL GROUP BY ALL HAVING count(*) > 1
