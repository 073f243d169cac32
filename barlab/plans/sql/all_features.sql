-- All eight indicators, with each ticker's first 14 rows trimmed in the middle.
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
), mc AS (
  SELECT ticker, n, date, close AS f, close AS sl FROM s WHERE n = 1
  UNION ALL
  SELECT s.ticker, s.n, s.date, mc.f + (CAST(2 AS DOUBLE) / 6) * (s.close - mc.f),
         mc.sl + (CAST(1 AS DOUBLE) / 89) * (s.close - mc.sl)
  FROM mc JOIN s ON s.ticker = mc.ticker AND s.n = mc.n + 1
), base AS (
  SELECT s.ticker, s.date, s.open, s.high, s.low, s.close, s.volume, s.n - 14 AS n,
         CAST(CASE WHEN mc.f > mc.sl THEN 1 ELSE -1 END AS INTEGER) AS ma_cross,
         CAST(sign(lag(s.close, 14) OVER (PARTITION BY s.ticker ORDER BY s.date) - s.close) AS DOUBLE) AS mean_reversion
  FROM s JOIN mc ON mc.ticker = s.ticker AND mc.n = s.n
), t AS (
  SELECT *, lag(close) OVER w AS pc, lag(high) OVER w AS ph, lag(low) OVER w AS pl,
         avg(volume) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS prev_mean,
         sum(((high + low + close) / 3) * volume) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS spv,
         sum(volume) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sv
  FROM base WHERE n >= 1
  WINDOW w AS (PARTITION BY ticker ORDER BY date)
), x AS (
  SELECT *,
         CASE WHEN pc IS NOT NULL THEN greatest(high - low, abs(high - pc), abs(low - pc)) END AS tr,
         CASE WHEN (high - ph) > (pl - low) AND (high - ph) > 0 THEN high - ph ELSE 0.0 END AS pdm,
         CASE WHEN (pl - low) > (high - ph) AND (pl - low) > 0 THEN pl - low ELSE 0.0 END AS mdm,
         CASE WHEN close - pc > 0 THEN close - pc ELSE 0.0 END AS gain,
         CASE WHEN close - pc < 0 THEN -(close - pc) ELSE 0.0 END AS loss
  FROM t
), r AS (
  SELECT ticker, n, tr AS tt, pdm AS sp, mdm AS sm, gain AS g, loss AS l, close AS h
  FROM x WHERE n = 1
  UNION ALL
  SELECT x.ticker, x.n, CASE WHEN x.tr IS NULL THEN r.tt WHEN r.tt IS NULL THEN x.tr ELSE r.tt + (CAST(1 AS DOUBLE) / 14) * (x.tr - r.tt) END, CASE WHEN x.pdm IS NULL THEN r.sp WHEN r.sp IS NULL THEN x.pdm ELSE r.sp + (CAST(1 AS DOUBLE) / 14) * (x.pdm - r.sp) END, CASE WHEN x.mdm IS NULL THEN r.sm WHEN r.sm IS NULL THEN x.mdm ELSE r.sm + (CAST(1 AS DOUBLE) / 14) * (x.mdm - r.sm) END,
         CASE WHEN x.gain IS NULL THEN r.g WHEN r.g IS NULL THEN x.gain ELSE r.g + (CAST(1 AS DOUBLE) / 14) * (x.gain - r.g) END, CASE WHEN x.loss IS NULL THEN r.l WHEN r.l IS NULL THEN x.loss ELSE r.l + (CAST(1 AS DOUBLE) / 14) * (x.loss - r.l) END,
         r.h + (CAST(2 AS DOUBLE) / 201) * (x.close - r.h)
  FROM r JOIN x ON x.ticker = r.ticker AND x.n = r.n + 1
), d AS (
  SELECT *, CASE WHEN tt IS NOT NULL AND tt <> 0 THEN 100 * (sp / tt) END AS plus_di,
            CASE WHEN tt IS NOT NULL AND tt <> 0 THEN 100 * (sm / tt) END AS minus_di
  FROM r
), dx AS (
  SELECT *, CASE WHEN plus_di + minus_di <> 0 THEN 100 * (abs(plus_di - minus_di) / (plus_di + minus_di)) END AS dx
  FROM d
), a AS (
  SELECT ticker, n, dx AS adx_s FROM dx WHERE n = 1
  UNION ALL
  SELECT dx.ticker, dx.n, CASE WHEN dx.dx IS NULL THEN a.adx_s WHEN a.adx_s IS NULL THEN dx.dx ELSE a.adx_s + (CAST(1 AS DOUBLE) / 14) * (dx.dx - a.adx_s) END
  FROM a JOIN dx ON dx.ticker = a.ticker AND dx.n = a.n + 1
), features AS (
  SELECT x.ticker, x.date, x.open, x.high, x.low, x.close, x.volume, x.ma_cross, x.mean_reversion,
         CASE WHEN x.n <= 20 THEN 0.0
              WHEN x.prev_mean > 0 THEN round_even((x.volume / x.prev_mean) * 10, 0) / 10
              WHEN x.volume > 0 THEN CAST('inf' AS DOUBLE) ELSE 0.0 END AS relative_volume,
         coalesce(a.adx_s, 0.0) AS adx, coalesce(dx.tt, 0.0) AS atr,
         CASE WHEN dx.l > 0 THEN 100 - (100 / (1 + dx.g / dx.l)) WHEN dx.g > 0 THEN 100.0 ELSE 0.0 END AS rsi,
         dx.h AS htf_ema,
         CASE WHEN x.sv <> 0 THEN x.spv / x.sv END AS daily_vwap
  FROM x JOIN dx ON dx.ticker = x.ticker AND dx.n = x.n JOIN a ON a.ticker = x.ticker AND a.n = x.n
)
SELECT * FROM features
