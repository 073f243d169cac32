-- Per delivery batch: rows, rows landing more than 3 days late, longest delay in days.
WITH d AS (
  SELECT batch_id,
         CAST(timezone('UTC', landed_at) AS DATE) - CAST(date AS DATE) AS delay_days
  FROM landed_bars
)
SELECT batch_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE delay_days > 3) AS BIGINT) AS late_rows,
       CAST(max(delay_days) AS INTEGER) AS max_delay_days
FROM d GROUP BY batch_id
