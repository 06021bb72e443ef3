-- Text-feed load: register every symbol seen (by first arrival), hold back symbols with unreadable measures, upsert the rest.
WITH text_lines AS (
  SELECT regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS symbol, TRY_CAST(regexp_extract(regexp_replace(trade_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS dt,
    CASE WHEN regexp_replace(open, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(open, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '' OR regexp_replace(open, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = 'NaN' THEN 0.0 ELSE TRY_CAST(regexp_replace(open, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS open, CASE WHEN regexp_replace(high, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(high, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '' OR regexp_replace(high, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = 'NaN' THEN 0.0 ELSE TRY_CAST(regexp_replace(high, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS high, CASE WHEN regexp_replace(low, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(low, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '' OR regexp_replace(low, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = 'NaN' THEN 0.0 ELSE TRY_CAST(regexp_replace(low, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS low, CASE WHEN regexp_replace(close, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(close, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '' OR regexp_replace(close, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = 'NaN' THEN 0.0 ELSE TRY_CAST(regexp_replace(close, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS close, CASE WHEN regexp_replace(adj_close, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(adj_close, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '' OR regexp_replace(adj_close, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = 'NaN' THEN 0.0 ELSE TRY_CAST(regexp_replace(adj_close, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS adj_close, CASE WHEN regexp_replace(volume, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(volume, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '' OR regexp_replace(volume, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = 'NaN' THEN 0.0 ELSE TRY_CAST(regexp_replace(volume, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS volume,
    received_at, file_name,
    (regexp_replace(open, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(open, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '' OR regexp_replace(open, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = 'NaN' OR regexp_full_match(regexp_replace(open, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AND (regexp_replace(high, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(high, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '' OR regexp_replace(high, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = 'NaN' OR regexp_full_match(regexp_replace(high, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AND (regexp_replace(low, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(low, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '' OR regexp_replace(low, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = 'NaN' OR regexp_full_match(regexp_replace(low, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AND (regexp_replace(close, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(close, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '' OR regexp_replace(close, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = 'NaN' OR regexp_full_match(regexp_replace(close, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AND (regexp_replace(adj_close, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(adj_close, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '' OR regexp_replace(adj_close, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = 'NaN' OR regexp_full_match(regexp_replace(adj_close, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AND (regexp_replace(volume, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(volume, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '' OR regexp_replace(volume, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = 'NaN' OR regexp_full_match(regexp_replace(volume, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS readable
  FROM bar_text_feed
),
named AS (SELECT * FROM text_lines WHERE symbol IS NOT NULL AND symbol <> ''),
held AS (SELECT DISTINCT symbol FROM named WHERE NOT readable),
seen AS (SELECT symbol, min(received_at) AS first_at FROM named GROUP BY symbol),
ranked AS (SELECT symbol, row_number() OVER (ORDER BY first_at, symbol) AS position FROM seen),
fresh AS (SELECT symbol, position FROM ranked WHERE symbol NOT IN (SELECT symbol FROM tickers)),
registered AS (
  SELECT ticker_id, symbol FROM tickers
  UNION ALL
  SELECT CAST(coalesce((SELECT max(ticker_id) FROM tickers), 0) + 1 + position - (SELECT min(position) FROM fresh) AS BIGINT), symbol
  FROM fresh
),
latest AS (
  SELECT symbol, dt, arg_max({'open': open, 'high': high, 'low': low, 'close': close, 'adj_close': adj_close, 'volume': volume}, received_at) AS m
  FROM named WHERE dt IS NOT NULL AND symbol NOT IN (SELECT symbol FROM held)
  GROUP BY symbol, dt
),
batch AS (
  SELECT r.ticker_id, l.dt, CASE WHEN l.m.open IS NULL OR isnan(l.m.open) THEN 0.0 ELSE l.m.open END AS open, CASE WHEN l.m.high IS NULL OR isnan(l.m.high) THEN 0.0 ELSE l.m.high END AS high, CASE WHEN l.m.low IS NULL OR isnan(l.m.low) THEN 0.0 ELSE l.m.low END AS low, CASE WHEN l.m.close IS NULL OR isnan(l.m.close) THEN 0.0 ELSE l.m.close END AS close, CASE WHEN l.m.adj_close IS NULL OR isnan(l.m.adj_close) THEN 0.0 ELSE l.m.adj_close END AS adj_close, CAST(trunc(CASE WHEN l.m.volume IS NULL OR isnan(l.m.volume) THEN 0.0 ELSE l.m.volume END) AS BIGINT) AS volume, 'yfinance' AS source
  FROM latest l JOIN registered r ON r.symbol = l.symbol
),
merged AS (
  SELECT o.id, o.ticker_id, o.dt,
    CASE WHEN b.ticker_id IS NOT NULL THEN b.open ELSE o.open END AS open, CASE WHEN b.ticker_id IS NOT NULL THEN b.high ELSE o.high END AS high, CASE WHEN b.ticker_id IS NOT NULL THEN b.low ELSE o.low END AS low, CASE WHEN b.ticker_id IS NOT NULL THEN b.close ELSE o.close END AS close, CASE WHEN b.ticker_id IS NOT NULL THEN b.adj_close ELSE o.adj_close END AS adj_close, CASE WHEN b.ticker_id IS NOT NULL THEN b.volume ELSE o.volume END AS volume, CASE WHEN b.ticker_id IS NOT NULL THEN b.source ELSE o.source END AS source
  FROM ohlcv_daily o LEFT JOIN batch b ON b.ticker_id = o.ticker_id AND b.dt = o.dt
  UNION ALL
  SELECT NULL AS id, b.ticker_id, b.dt, b.open, b.high, b.low, b.close, b.adj_close, b.volume, b.source FROM batch b
  WHERE NOT EXISTS (SELECT 1 FROM ohlcv_daily o WHERE o.ticker_id = b.ticker_id AND o.dt = b.dt)
)
SELECT r.symbol, m.ticker_id, m.dt, m.open, m.high, m.low, m.close, m.adj_close, m.volume, m.source FROM merged m JOIN registered r ON r.ticker_id = m.ticker_id
