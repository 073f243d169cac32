-- Landed rows with no NULL and no NaN in any column; copies kept.
SELECT * FROM landed_bars
WHERE seq IS NOT NULL AND batch_id IS NOT NULL AND landed_at IS NOT NULL
  AND ticker IS NOT NULL AND date IS NOT NULL
  AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
  AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
  AND volume IS NOT NULL AND NOT isnan(volume)
