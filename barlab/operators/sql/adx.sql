-- Wilder smoothing (14) of DX; 0 until the first directional move.
WITH RECURSIVE complete AS (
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
), x AS (
  SELECT ticker, n, date,
         CASE WHEN pc IS NOT NULL THEN greatest(high - low, abs(high - pc), abs(low - pc)) END AS tr,
         CASE WHEN (high - ph) > (pl - low) AND (high - ph) > 0 THEN high - ph ELSE 0.0 END AS pdm,
         CASE WHEN (pl - low) > (high - ph) AND (pl - low) > 0 THEN pl - low ELSE 0.0 END AS mdm,
         CASE WHEN close - pc > 0 THEN close - pc ELSE 0.0 END AS gain,
         CASE WHEN close - pc < 0 THEN -(close - pc) ELSE 0.0 END AS loss
  FROM s
), r AS (
  SELECT ticker, n, date, tr AS t, pdm AS sp, mdm AS sm, CAST(NULL AS DOUBLE) AS ax,
         gain AS g, loss AS l
  FROM x WHERE n = 1
  UNION ALL
  SELECT x.ticker, x.n, x.date, CASE WHEN x.tr IS NULL THEN r.t WHEN r.t IS NULL THEN x.tr ELSE r.t + (CAST(1 AS DOUBLE) / 14) * (x.tr - r.t) END, CASE WHEN x.pdm IS NULL THEN r.sp WHEN r.sp IS NULL THEN x.pdm ELSE r.sp + (CAST(1 AS DOUBLE) / 14) * (x.pdm - r.sp) END, CASE WHEN x.mdm IS NULL THEN r.sm WHEN r.sm IS NULL THEN x.mdm ELSE r.sm + (CAST(1 AS DOUBLE) / 14) * (x.mdm - r.sm) END,
         NULL, CASE WHEN x.gain IS NULL THEN r.g WHEN r.g IS NULL THEN x.gain ELSE r.g + (CAST(1 AS DOUBLE) / 14) * (x.gain - r.g) END, CASE WHEN x.loss IS NULL THEN r.l WHEN r.l IS NULL THEN x.loss ELSE r.l + (CAST(1 AS DOUBLE) / 14) * (x.loss - r.l) END
  FROM r JOIN x ON x.ticker = r.ticker AND x.n = r.n + 1
), d AS (
  SELECT *, CASE WHEN t IS NOT NULL AND t <> 0 THEN 100 * (sp / t) END AS plus_di,
            CASE WHEN t IS NOT NULL AND t <> 0 THEN 100 * (sm / t) END AS minus_di
  FROM r
), dx AS (
  SELECT *, CASE WHEN plus_di + minus_di <> 0 THEN 100 * (abs(plus_di - minus_di) / (plus_di + minus_di)) END AS dx
  FROM d
), a AS (
  SELECT ticker, n, date, dx AS adx_s FROM dx WHERE n = 1
  UNION ALL
  SELECT dx.ticker, dx.n, dx.date, CASE WHEN dx.dx IS NULL THEN a.adx_s WHEN a.adx_s IS NULL THEN dx.dx ELSE a.adx_s + (CAST(1 AS DOUBLE) / 14) * (dx.dx - a.adx_s) END
  FROM a JOIN dx ON dx.ticker = a.ticker AND dx.n = a.n + 1
)
SELECT ticker, date, coalesce(adx_s, 0.0) AS adx FROM a
