-- Stored rows whose prices or volume differ from the cleaned feed.
WITH complete AS (
  SELECT * FROM landed_bars
  WHERE seq IS NOT NULL AND batch_id IS NOT NULL AND landed_at IS NOT NULL
    AND ticker IS NOT NULL AND date IS NOT NULL
    AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
    AND volume IS NOT NULL AND NOT isnan(volume)
), firsts AS (
  SELECT * FROM complete QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY seq) = 1
), clean AS (
  SELECT ticker, date, open, high, low, close, volume FROM firsts
  WHERE open > 0 AND high > 0 AND low > 0 AND close > 0
    AND high >= low AND high >= open AND high >= close AND low <= open AND low <= close
    AND volume >= 0
)
SELECT c.ticker, c.date, s.close AS stored_close, c.close AS feed_close, s.volume AS stored_volume, c.volume AS feed_volume
FROM clean c JOIN stored_prices s ON s.ticker = c.ticker AND s.date = c.date
WHERE s.open <> CAST(CAST(c.open AS VARCHAR) AS DECIMAL(12,4)) OR s.high <> CAST(CAST(c.high AS VARCHAR) AS DECIMAL(12,4))
   OR s.low <> CAST(CAST(c.low AS VARCHAR) AS DECIMAL(12,4)) OR s.close <> CAST(CAST(c.close AS VARCHAR) AS DECIMAL(12,4))
   OR s.volume <> CAST(round_even(c.volume, 0) AS BIGINT)
