-- Named models ranked by RMSE against actual adjusted closes.
WITH evaluated AS (
  SELECT p.*, o.adj_close AS true_close, p.y_pred - o.adj_close AS error
  FROM predictions_daily p JOIN ohlcv_daily o ON o.ticker_id = p.ticker_id AND o.dt = p.target_date
  WHERE o.adj_close IS NOT NULL
),
scored AS (
  SELECT model_name, count(*) AS n, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
  FROM evaluated WHERE model_name IS NOT NULL GROUP BY model_name
)
SELECT model_name, n, rmse, mae, row_number() OVER (ORDER BY rmse, model_name) = 1 AS best FROM scored
