-- Feed rows dated in the 3 x 365-day window ending at the newest delivered date.
WITH params AS (SELECT max(CAST(bar_date AS DATE)) AS as_of FROM bar_feed)
SELECT f.* FROM bar_feed f, params p WHERE CAST(f.bar_date AS DATE) BETWEEN p.as_of - 1095 AND p.as_of
