SELECT news_id, news_date AS market_date, news_date != CAST(time AS DATE) AS moved, market_change, sign
FROM (
    SELECT *, timezone('America/New_York', time) AS clock,
           CAST(clock AS DATE) + CAST(hour(clock) >= 16 AS INT) AS news_date
    FROM news WHERE time IS NOT NULL
)
LEFT JOIN changes USING (ticker, news_date)
