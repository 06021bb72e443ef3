-- Feed rows fetched more than 3 calendar days (UTC) after their bar date.
SELECT * FROM (
  SELECT symbol, CAST(bar_date AS DATE) AS dt, fetched_at,
    CAST(CAST(timezone('UTC', fetched_at) AS DATE) - CAST(bar_date AS DATE) AS INTEGER) AS lag_days, source_file
  FROM bar_feed
) WHERE lag_days > 3
