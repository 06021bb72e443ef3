-- Weekly rows, non-null values, mean and sample deviation of each training feature.
WITH long AS (
  SELECT CAST(date_trunc('week', asof_date) AS DATE) AS week, 'lag_close_1' AS feature, lag_close_1 AS value FROM training_dataset
  UNION ALL SELECT CAST(date_trunc('week', asof_date) AS DATE) AS week, 'ma_5' AS feature, ma_5 AS value FROM training_dataset
  UNION ALL SELECT CAST(date_trunc('week', asof_date) AS DATE) AS week, 'ma_20' AS feature, ma_20 AS value FROM training_dataset
  UNION ALL SELECT CAST(date_trunc('week', asof_date) AS DATE) AS week, 'ma_gap' AS feature, ma_gap AS value FROM training_dataset
  UNION ALL SELECT CAST(date_trunc('week', asof_date) AS DATE) AS week, 'std_20' AS feature, std_20 AS value FROM training_dataset
  UNION ALL SELECT CAST(date_trunc('week', asof_date) AS DATE) AS week, 'lag_vol_1' AS feature, lag_vol_1 AS value FROM training_dataset
  UNION ALL SELECT CAST(date_trunc('week', asof_date) AS DATE) AS week, 'vol_z20' AS feature, vol_z20 AS value FROM training_dataset
)
SELECT week, feature, count(*) AS rows,
  count(CASE WHEN NOT isnan(value) THEN value END) AS n,
  avg(CASE WHEN NOT isnan(value) THEN value END) AS mean,
  stddev_samp(CASE WHEN NOT isnan(value) THEN value END) AS stddev
FROM long GROUP BY week, feature
