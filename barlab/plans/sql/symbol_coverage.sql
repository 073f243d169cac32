-- Every ticker of the symbol list or the feed, matched exactly.
WITH listed AS (SELECT ticker, bool_or(tracked) AS tracked FROM symbols GROUP BY ticker),
     fed AS (SELECT ticker, count(*) AS landed_rows FROM landed_bars GROUP BY ticker)
SELECT coalesce(l.ticker, f.ticker) AS ticker, l.ticker IS NOT NULL AS in_symbols, l.tracked,
       CAST(coalesce(f.landed_rows, 0) AS BIGINT) AS landed_rows
FROM listed l FULL OUTER JOIN fed f ON f.ticker = l.ticker
