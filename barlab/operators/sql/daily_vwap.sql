-- Rolling VWAP over up to the last 20 bars; NULL when the volume sum is 0.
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
), m AS (
  SELECT *, sum(((high + low + close) / 3) * volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS spv,
         sum(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sv
  FROM clean
)
SELECT ticker, date, CASE WHEN sv <> 0 THEN spv / sv END AS daily_vwap FROM m
