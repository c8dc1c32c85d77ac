SELECT row_number() OVER (ORDER BY time NULLS LAST, news_id) AS position, news_id, ticker, time, market_change
FROM dated LEFT JOIN changes USING (ticker, news_date)
