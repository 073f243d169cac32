-- Cleaned text bars: complete lines, first per (ticker, date), typed, valid.
WITH complete AS (
  SELECT * FROM text_bars
  WHERE seq IS NOT NULL AND file_name IS NOT NULL AND line_no IS NOT NULL AND ticker IS NOT NULL
    AND date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND volume IS NOT NULL
), firsts AS (
  SELECT * FROM complete QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY seq) = 1
), typed AS (
  SELECT ticker, CAST(CAST(date AS DATE) AS TIMESTAMP) AS date,
         CASE WHEN regexp_full_match(open, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(open AS DOUBLE) END AS open,
         CASE WHEN regexp_full_match(high, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(high AS DOUBLE) END AS high,
         CASE WHEN regexp_full_match(low, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(low AS DOUBLE) END AS low,
         CASE WHEN regexp_full_match(close, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(close AS DOUBLE) END AS close,
         CASE WHEN regexp_full_match(volume, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(volume AS DOUBLE) END AS volume
  FROM firsts
)
SELECT * FROM typed WHERE open > 0 AND high > 0 AND low > 0 AND close > 0
  AND high >= low AND high >= open AND high >= close AND low <= open AND low <= close
  AND volume >= 0
