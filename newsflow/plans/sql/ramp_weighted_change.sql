SELECT ticker, news_date, 4 * sum(residual) AS flat, sum(step * residual) / 7 AS ramp,
       sum(step * residual) / sum(step) AS ramp_mean
FROM news_days LEFT JOIN forwards USING (ticker, news_date) GROUP BY ticker, news_date
