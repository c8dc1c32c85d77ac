SELECT news_id, ticker, status, market_change, sign
FROM (
    SELECT *, if(news_date + 7 <= (SELECT max(date) FROM sessions WHERE ticker = 'SPY'), 'ready', 'pending') AS status
    FROM dated WHERE time IS NOT NULL
)
LEFT JOIN (SELECT *, 'ready' AS status FROM changes) USING (ticker, news_date, status)
