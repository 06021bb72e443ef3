-- Stored predictions of known tickers as the dashboard table.
SELECT p.id, p.target_date AS date, t.symbol AS ticker, p.y_pred AS pred_close, p.model_name AS model, p.run_id
FROM predictions_daily p JOIN tickers t ON t.ticker_id = p.ticker_id
