-- Experiment metrics per prediction run.
WITH paired AS (
  SELECT p.run_id, p.model_name, p.target_date, p.y_pred - o.adj_close AS error
  FROM predictions_daily p LEFT JOIN ohlcv_daily o
    ON o.ticker_id = p.ticker_id AND o.dt = p.target_date AND o.adj_close IS NOT NULL
)
SELECT run_id, model_name, count(*) AS predictions, count(error) AS n,
  sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
  min(target_date) AS first_target, max(target_date) AS last_target
FROM paired GROUP BY run_id, model_name
