-- RMSE and MAE of the previous-close and five-bar-mean predictors.
SELECT 'lag_close_1' AS predictor, count(*) AS n, sqrt(avg((lag_close_1 - y_price_next) * (lag_close_1 - y_price_next))) AS rmse, avg(abs(lag_close_1 - y_price_next)) AS mae FROM training_dataset WHERE lag_close_1 IS NOT NULL AND NOT isnan(lag_close_1)
UNION ALL
SELECT 'ma_5' AS predictor, count(*) AS n, sqrt(avg((ma_5 - y_price_next) * (ma_5 - y_price_next))) AS rmse, avg(abs(ma_5 - y_price_next)) AS mae FROM training_dataset WHERE ma_5 IS NOT NULL AND NOT isnan(ma_5)
