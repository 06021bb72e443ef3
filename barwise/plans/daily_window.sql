-- Feed rows a daily run for the day after the newest delivery loads: that one date.
WITH params AS (SELECT max(CAST(bar_date AS DATE)) + 1 AS ds FROM bar_feed)
SELECT f.* FROM bar_feed f, params p WHERE CAST(f.bar_date AS DATE) >= p.ds - 1 AND CAST(f.bar_date AS DATE) < p.ds
