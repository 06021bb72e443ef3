-- Stored bars whose adj_close differs from the latest delivered value.
WITH latest AS (
  SELECT symbol, CAST(bar_date AS DATE) AS dt, arg_max({'v': adj_close, 'at': fetched_at}, fetched_at) AS m
  FROM bar_feed GROUP BY symbol, CAST(bar_date AS DATE)
)
SELECT t.symbol, o.ticker_id, o.dt, o.adj_close AS stored_adj_close, l.m.v AS latest_adj_close, l.m.at AS latest_fetched_at
FROM ohlcv_daily o JOIN tickers t ON t.ticker_id = o.ticker_id
JOIN latest l ON l.symbol = t.symbol AND l.dt = o.dt
WHERE l.m.v IS NOT NULL AND NOT isnan(l.m.v) AND (o.adj_close IS NULL OR o.adj_close <> l.m.v)
