-- Every landed row cleaning rejects, with the first reason that applies.
WITH tagged AS (
  SELECT *, (seq IS NOT NULL AND batch_id IS NOT NULL AND landed_at IS NOT NULL
    AND ticker IS NOT NULL AND date IS NOT NULL
    AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
    AND volume IS NOT NULL AND NOT isnan(volume)) AS complete FROM landed_bars
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY seq) AS k
  FROM tagged WHERE complete
)
SELECT seq, batch_id, ticker, date, 'incomplete' AS reason FROM tagged WHERE NOT complete
UNION ALL
SELECT seq, batch_id, ticker, date, 'repeated_key' FROM ranked WHERE k > 1
UNION ALL
SELECT seq, batch_id, ticker, date, 'invalid' FROM ranked WHERE k = 1 AND NOT (open > 0 AND high > 0 AND low > 0 AND close > 0
  AND high >= low AND high >= open AND high >= close AND low <= open AND low <= close
  AND volume >= 0)
