-- Later complete rows of a key that differ from the kept (first complete) row.
WITH complete AS (
  SELECT DISTINCT seq, ticker, date, open, high, low, close, volume FROM landed_bars WHERE seq IS NOT NULL AND batch_id IS NOT NULL AND landed_at IS NOT NULL
    AND ticker IS NOT NULL AND date IS NOT NULL
    AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
    AND volume IS NOT NULL AND NOT isnan(volume)
), kept AS (
  SELECT * FROM complete QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY seq) = 1
)
SELECT l.ticker, l.date, k.seq AS kept_seq, l.seq AS later_seq, k.close AS kept_close, l.close AS later_close
FROM complete l JOIN kept k ON l.ticker = k.ticker AND l.date = k.date
WHERE l.seq > k.seq
  AND (l.open <> k.open OR l.high <> k.high OR l.low <> k.low OR l.close <> k.close OR l.volume <> k.volume)
