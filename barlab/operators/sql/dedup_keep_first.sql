-- The smallest-seq row of each (ticker, date), values unchanged.
SELECT * FROM landed_bars
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY seq) = 1
