-- The stored bars with the calendar year of dt.
SELECT *, CAST(year(dt) AS INTEGER) AS year FROM ohlcv_daily
