WITH slopes AS (
    SELECT ticker, news_date, CASE WHEN count(*) = 1 THEN 0 ELSE regr_slope(close, x) END AS slope
    FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, news_date ORDER BY date) AS x
        FROM news_days JOIN updated_prices USING (ticker) WHERE date >= news_date - 30 AND date < news_date
    )
    GROUP BY ticker, news_date
),
revised AS (
    SELECT s.ticker, news_date, 4 * sum(p.close - slope * b.close) AS new_change
    FROM slopes s
    JOIN updated_prices p ON p.ticker = s.ticker AND p.date >= news_date AND p.date < news_date + 7
    JOIN updated_prices b ON b.ticker = 'SPY' AND b.date = p.date
    GROUP BY s.ticker, news_date
),
changed AS (
    SELECT ticker, date FROM updated_prices WHERE action != 'unchanged'
)
SELECT news_id, ticker, market_change AS old_change, new_change, sign AS old_sign,
       CAST(new_change < 0 AS INT) AS new_sign
FROM dated d LEFT JOIN changes USING (ticker, news_date) LEFT JOIN revised USING (ticker, news_date)
WHERE EXISTS (FROM changed c WHERE c.ticker = d.ticker AND date >= d.news_date - 30 AND date < d.news_date + 7)
   OR EXISTS (FROM changed c WHERE c.ticker = 'SPY' AND date >= d.news_date AND date < d.news_date + 7)
