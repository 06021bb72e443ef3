-- Every registered ticker and whether it has a stored bar.
SELECT t.ticker_id, t.symbol, t.ticker_id IN (SELECT ticker_id FROM ohlcv_daily) AS has_bars FROM tickers t
