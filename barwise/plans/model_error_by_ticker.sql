-- Prediction error per ticker and model.
WITH evaluated AS (
  SELECT p.*, o.adj_close AS true_close, p.y_pred - o.adj_close AS error
  FROM predictions_daily p JOIN ohlcv_daily o ON o.ticker_id = p.ticker_id AND o.dt = p.target_date
  WHERE o.adj_close IS NOT NULL
)
SELECT ticker_id, model_name, count(*) AS n, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
  avg(CASE WHEN true_close <> 0 THEN abs(error) / abs(true_close) END) AS mape
FROM evaluated GROUP BY ticker_id, model_name
