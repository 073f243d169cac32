-- Row and ticker counts of the raw, cleaned and feature stages.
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
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n FROM clean
)
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT ticker) AS BIGINT) AS tickers FROM landed_bars
UNION ALL
SELECT 'cleaned', CAST(count(*) AS BIGINT), CAST(count(DISTINCT ticker) AS BIGINT) FROM clean
UNION ALL
SELECT 'features', CAST(count(*) AS BIGINT), CAST(count(DISTINCT ticker) AS BIGINT) FROM s WHERE n > 14
