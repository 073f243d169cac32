-- Fields whose values differ between cleaned text bars and cleaned landed bars.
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
), tcomplete AS (
  SELECT * FROM text_bars
  WHERE seq IS NOT NULL AND file_name IS NOT NULL AND line_no IS NOT NULL AND ticker IS NOT NULL
    AND date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND volume IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY seq) = 1
), ttyped AS (
  SELECT ticker, CAST(CAST(date AS DATE) AS TIMESTAMP) AS date, CASE WHEN regexp_full_match(open, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(open AS DOUBLE) END AS open, CASE WHEN regexp_full_match(high, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(high AS DOUBLE) END AS high,
         CASE WHEN regexp_full_match(low, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(low AS DOUBLE) END AS low, CASE WHEN regexp_full_match(close, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(close AS DOUBLE) END AS close, CASE WHEN regexp_full_match(volume, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(volume AS DOUBLE) END AS volume
  FROM tcomplete
), tclean AS (
  SELECT * FROM ttyped
  WHERE open > 0 AND high > 0 AND low > 0 AND close > 0
    AND high >= low AND high >= open AND high >= close AND low <= open AND low <= close AND volume >= 0
), pairs AS (
  SELECT c.ticker, c.date, f.field, f.feed_value, f.text_value
  FROM clean c JOIN tclean t ON t.ticker = c.ticker AND t.date = c.date,
  LATERAL (VALUES ('open', c.open, t.open), ('high', c.high, t.high), ('low', c.low, t.low),
                  ('close', c.close, t.close), ('volume', c.volume, t.volume)) f(field, feed_value, text_value)
)
SELECT * FROM pairs WHERE feed_value <> text_value
