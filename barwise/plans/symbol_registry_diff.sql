-- Symbols to register, no longer listed, or differing only by case.
WITH universe AS (
  SELECT symbol, min(position) AS position
  FROM (SELECT regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS symbol, position FROM ticker_list)
  WHERE symbol IS NOT NULL AND symbol <> ''
  GROUP BY symbol
),
both_sides AS (
  SELECT coalesce(u.symbol, t.symbol) AS symbol, u.symbol IS NOT NULL AS in_universe,
         t.symbol IS NOT NULL AS in_tickers, t.ticker_id
  FROM universe u FULL OUTER JOIN tickers t ON t.symbol = u.symbol
),
twins AS (SELECT upper(symbol) AS folded FROM both_sides GROUP BY upper(symbol) HAVING count(DISTINCT symbol) > 1)
SELECT symbol, in_universe, in_tickers, ticker_id, upper(symbol) IN (SELECT folded FROM twins) AS case_twin
FROM both_sides
WHERE in_universe <> in_tickers OR upper(symbol) IN (SELECT folded FROM twins)
