SELECT ticker, date, close, count(*) AS copies,
       CAST(row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS INT) AS session_number
FROM prices WHERE isfinite(close) GROUP BY ticker, date, close
