-- Per ticker: landed rows, rows per rejection reason, and kept rows.
WITH tagged AS (
  SELECT *, (seq IS NOT NULL AND batch_id IS NOT NULL AND landed_at IS NOT NULL
    AND ticker IS NOT NULL AND date IS NOT NULL
    AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
    AND volume IS NOT NULL AND NOT isnan(volume)) AS complete FROM landed_bars
), ranked AS (
  SELECT *, CASE WHEN complete THEN row_number() OVER (PARTITION BY ticker, date, complete ORDER BY seq) END AS k
  FROM tagged
), reasons AS (
  SELECT ticker,
         CASE WHEN NOT complete THEN 'incomplete' WHEN k > 1 THEN 'repeated_key'
              WHEN NOT (open > 0 AND high > 0 AND low > 0 AND close > 0
  AND high >= low AND high >= open AND high >= close AND low <= open AND low <= close
  AND volume >= 0) THEN 'invalid' ELSE 'kept' END AS reason
  FROM ranked
)
SELECT ticker, CAST(count(*) AS BIGINT) AS landed_rows,
       CAST(count(*) FILTER (WHERE reason = 'incomplete') AS BIGINT) AS incomplete,
       CAST(count(*) FILTER (WHERE reason = 'repeated_key') AS BIGINT) AS repeated_key,
       CAST(count(*) FILTER (WHERE reason = 'invalid') AS BIGINT) AS invalid,
       CAST(count(*) FILTER (WHERE reason = 'kept') AS BIGINT) AS kept
FROM reasons GROUP BY ticker
