WITH rows AS (
    SELECT ticker, date,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
           CASE WHEN isnan(dividends) THEN NULL ELSE dividends END AS dividends
    FROM halted_snapshot
), closes AS (
    SELECT *, last_value(CASE WHEN close > 0 THEN close END IGNORE NULLS) OVER (
        PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c
    FROM rows
), factors AS (
    SELECT *, CASE WHEN dividends > 0 AND dividends < c THEN 1 - dividends / c ELSE 1 END AS factor FROM closes
), products AS (
    SELECT *, coalesce(product(factor) OVER (
        PARTITION BY ticker ORDER BY date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS f
    FROM factors
)
SELECT ticker, date, open * f AS open, high * f AS high, low * f AS low, close * f AS close, volume, dividends
FROM products
