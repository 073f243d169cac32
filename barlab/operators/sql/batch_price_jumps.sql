SELECT b.seq, b.ticker, b.date, b.close, s.date AS stored_date, s.close AS stored_close,
       CASE WHEN s.close <> 0 THEN b.close::DOUBLE / s.close::DOUBLE END AS jump
FROM feature_batch b ASOF LEFT JOIN stored_prices s ON b.ticker = s.ticker AND b.date > s.date
