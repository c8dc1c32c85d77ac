SELECT ticker, news_date, date, step, close, benchmark_close, residual
FROM news_days JOIN forwards USING (ticker, news_date)
