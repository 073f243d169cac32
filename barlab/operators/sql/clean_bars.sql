-- Cleaned bars: first complete arrival per (ticker, date), kept only if it is a valid bar.
WITH complete AS (
  SELECT * FROM landed_bars
  WHERE seq IS NOT NULL AND batch_id IS NOT NULL AND landed_at IS NOT NULL
    AND ticker IS NOT NULL AND date IS NOT NULL
    AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
    AND volume IS NOT NULL AND NOT isnan(volume)
), firsts AS (
  SELECT ticker, date, arg_min(open, seq) AS open, arg_min(high, seq) AS high,
         arg_min(low, seq) AS low, arg_min(close, seq) AS close, arg_min(volume, seq) AS volume
  FROM complete GROUP BY ticker, date
)
SELECT ticker, date, open, high, low, close, volume FROM firsts
WHERE open > 0 AND high > 0 AND low > 0 AND close > 0
  AND high >= low AND high >= open AND high >= close AND low <= open AND low <= close
  AND volume >= 0
