-- Suspicious stored bars per ticker_id.
SELECT ticker_id, count(*) AS bars,
  count(*) FILTER (WHERE open = 0 OR high = 0 OR low = 0 OR close = 0 OR adj_close = 0) AS zero_price_bars,
  count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR adj_close IS NULL OR volume IS NULL) AS null_bars,
  count(*) FILTER (WHERE open = 0 AND high = 0 AND low = 0 AND close = 0 AND adj_close = 0 AND volume = 0) AS all_zero_bars,
  count(*) FILTER (WHERE high < low) AS inverted_bars
FROM ohlcv_daily GROUP BY ticker_id
