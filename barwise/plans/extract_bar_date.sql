-- The yyyy-mm-dd date written at the start of each text line's trade_date.
SELECT ticker, trade_date, TRY_CAST(regexp_extract(regexp_replace(trade_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS dt FROM bar_text_feed
