-- Plus and minus directional movement.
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
), s AS (
  SELECT *, row_number() OVER w AS n, lag(close) OVER w AS pc, lag(high) OVER w AS ph, lag(low) OVER w AS pl
  FROM clean WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date,
       CASE WHEN (high - ph) > (pl - low) AND (high - ph) > 0 THEN high - ph ELSE 0.0 END AS plus_dm,
       CASE WHEN (pl - low) > (high - ph) AND (pl - low) > 0 THEN pl - low ELSE 0.0 END AS minus_dm
FROM s
