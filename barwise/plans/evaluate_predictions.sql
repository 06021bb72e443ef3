-- Each prediction with a bar on its target date, with actual close and absolute error.
SELECT p.id, p.ticker_id, t.symbol AS ticker, p.target_date AS date, p.model_name AS model,
  p.y_pred AS pred_close, o.adj_close AS true_close, abs(p.y_pred - o.adj_close) AS abs_error
FROM predictions_daily p JOIN ohlcv_daily o ON o.ticker_id = p.ticker_id AND o.dt = p.target_date
LEFT JOIN tickers t ON t.ticker_id = p.ticker_id
