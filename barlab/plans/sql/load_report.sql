-- Per ticker: where the cleaned bars go in a feed load.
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
), t AS (
  SELECT ticker, date,
         sum(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sv
  FROM s WHERE n > 14
), tagged AS (
  SELECT t.ticker, t.sv <> 0 AS complete, st.ticker IS NOT NULL AS stored
  FROM t LEFT JOIN stored_prices st ON st.ticker = t.ticker AND st.date = t.date
), per AS (
  SELECT ticker, count(*) FILTER (WHERE NOT complete) AS incomplete,
         count(*) FILTER (WHERE complete AND stored) AS already_stored,
         count(*) FILTER (WHERE complete AND NOT stored) AS new_rows
  FROM tagged GROUP BY ticker
), rows AS (SELECT ticker, count(*) AS clean_rows FROM clean GROUP BY ticker)
SELECT r.ticker, CAST(r.clean_rows AS BIGINT) AS clean_rows, CAST(least(r.clean_rows, 14) AS BIGINT) AS warmup,
       CAST(coalesce(p.incomplete, 0) AS BIGINT) AS incomplete, CAST(coalesce(p.already_stored, 0) AS BIGINT) AS already_stored,
       CAST(coalesce(p.new_rows, 0) AS BIGINT) AS new_rows
FROM rows r LEFT JOIN per p ON p.ticker = r.ticker
