SELECT ticker, news_date AS date, slope, market_change
FROM (
    SELECT ticker, min(date) + 1 + CAST(unnest(range(max(date) - min(date))) AS INT) AS news_date
    FROM sessions GROUP BY ticker
)
LEFT JOIN trends USING (ticker, news_date) LEFT JOIN changes USING (ticker, news_date)
