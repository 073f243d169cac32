-- Landed rows obeying the ten bar rules; NULL or NaN fails.
SELECT * FROM landed_bars
WHERE NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) OR isnan(volume))
  AND open > 0 AND high > 0 AND low > 0 AND close > 0
  AND high >= low AND high >= open AND high >= close AND low <= open AND low <= close
  AND volume >= 0
