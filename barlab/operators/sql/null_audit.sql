-- Missing values (NULL, or NaN for doubles) per column of the landed feed.
WITH c AS (
  SELECT count(*) FILTER (WHERE seq IS NULL) AS seq,
         count(*) FILTER (WHERE batch_id IS NULL) AS batch_id,
         count(*) FILTER (WHERE landed_at IS NULL) AS landed_at,
         count(*) FILTER (WHERE ticker IS NULL) AS ticker,
         count(*) FILTER (WHERE date IS NULL) AS date,
         count(*) FILTER (WHERE open IS NULL OR isnan(open)) AS open,
         count(*) FILTER (WHERE high IS NULL OR isnan(high)) AS high,
         count(*) FILTER (WHERE low IS NULL OR isnan(low)) AS low,
         count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS close,
         count(*) FILTER (WHERE volume IS NULL OR isnan(volume)) AS volume
  FROM landed_bars
)
SELECT column_name, CAST(missing AS BIGINT) AS missing, missing > 0 AS any_missing
FROM (UNPIVOT c ON seq, batch_id, landed_at, ticker, date, open, high, low, close, volume
      INTO NAME column_name VALUE missing)
