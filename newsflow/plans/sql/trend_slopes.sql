SELECT ticker, news_date, coalesce(n_lookback, 0) AS n_sessions, first_session, last_session, slope, intercept
FROM news_days LEFT JOIN trends USING (ticker, news_date)
