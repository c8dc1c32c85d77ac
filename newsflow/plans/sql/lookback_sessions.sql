SELECT ticker, news_date, date, CAST(x AS INT) AS session_number, close, intercept + slope * x AS trend
FROM news_days JOIN lookbacks USING (ticker, news_date) JOIN trends USING (ticker, news_date)
