-- Rows tagged around a cutoff 80% of the way through the asof_date span.
WITH params AS (
  SELECT min(asof_date) + CAST(floor(0.8 * (max(asof_date) - min(asof_date))) AS INTEGER) AS cutoff
  FROM training_dataset
),
labelled AS (
  SELECT ticker_id, asof_date, lead(asof_date) OVER (PARTITION BY ticker_id ORDER BY asof_date) AS label_date
  FROM training_dataset
)
SELECT l.ticker_id, l.asof_date,
  CASE WHEN l.asof_date >= p.cutoff THEN 'test' WHEN l.label_date < p.cutoff THEN 'train' ELSE 'excluded' END AS split
FROM labelled l, params p
