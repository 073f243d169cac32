-- Typed text bars: dates at midnight, plain decimal numbers, anything else NULL.
SELECT seq, ticker, CAST(CAST(date AS DATE) AS TIMESTAMP) AS date,
       CASE WHEN regexp_full_match(open, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(open AS DOUBLE) END AS open,
       CASE WHEN regexp_full_match(high, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(high AS DOUBLE) END AS high,
       CASE WHEN regexp_full_match(low, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(low AS DOUBLE) END AS low,
       CASE WHEN regexp_full_match(close, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(close AS DOUBLE) END AS close,
       CASE WHEN regexp_full_match(volume, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(volume AS DOUBLE) END AS volume
FROM text_bars
