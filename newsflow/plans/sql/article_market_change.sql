SELECT news_id, ticker, news_date, coalesce(n_lookback, 0) AS n_lookback, coalesce(n_forward, 0) AS n_forward,
       market_change
FROM dated LEFT JOIN trends USING (ticker, news_date) LEFT JOIN changes USING (ticker, news_date)
