-- Distinct landed rows occurring more than once (NULL equals NULL, NaN equals NaN).
SELECT seq, batch_id, landed_at, ticker, date, open, high, low, close, volume,
       CAST(count(*) AS BIGINT) AS copies
FROM landed_bars
GROUP BY ALL
HAVING count(*) > 1
