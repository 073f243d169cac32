-- Landed bars of tracked tickers dated in [2024-01-01, 2025-01-01).
SELECT * FROM landed_bars
WHERE date >= TIMESTAMP '2024-01-01 00:00:00' AND date < TIMESTAMP '2025-01-01 00:00:00'
  AND ticker IN (SELECT ticker FROM symbols WHERE tracked)
