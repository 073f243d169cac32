-- Per tracked symbol: months to fetch and the fetch range ending 2025-12-31.
WITH seen AS (SELECT DISTINCT ticker FROM stored_prices),
     t AS (
       SELECT sy.symbol_id, sy.ticker, CAST(CASE WHEN seen.ticker IS NOT NULL THEN 1 ELSE 12 END AS INTEGER) AS months
       FROM symbols sy LEFT JOIN seen ON seen.ticker = sy.ticker WHERE sy.tracked
     )
SELECT symbol_id, ticker, months, CAST(DATE '2025-12-31' - to_months(months) AS DATE) AS start_date,
       DATE '2025-12-31' AS end_date
FROM t
