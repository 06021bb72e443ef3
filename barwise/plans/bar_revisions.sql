-- Bars delivered with more than one distinct set of measures.
WITH g AS (
  SELECT symbol, CAST(bar_date AS DATE) AS dt, count(*) AS deliveries,
    count(DISTINCT {'open': open, 'high': high, 'low': low, 'close': close, 'adj_close': adj_close, 'volume': volume}) AS versions,
    min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
    arg_min({'v': adj_close}, fetched_at).v AS adj_close_first,
    arg_max({'v': adj_close}, fetched_at).v AS adj_close_last
  FROM bar_feed GROUP BY symbol, CAST(bar_date AS DATE)
)
SELECT * FROM g WHERE versions > 1
