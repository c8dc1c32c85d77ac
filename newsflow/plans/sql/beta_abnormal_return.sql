WITH fits AS (
    SELECT d.ticker, news_date, CAST(count(own) AS INT) AS n_returns,
           CASE WHEN count(own) >= 3 AND count(DISTINCT market) > 1 THEN regr_intercept(own, market) END AS alpha,
           CASE WHEN count(own) >= 3 AND count(DISTINCT market) > 1 THEN regr_slope(own, market) END AS beta
    FROM news_days d
    LEFT JOIN session_returns r ON r.ticker = d.ticker AND date >= news_date - 30 AND date < news_date
    GROUP BY d.ticker, news_date
)
SELECT f.*, sum(own - alpha - beta * market) AS abnormal_return
FROM fits f LEFT JOIN session_returns r ON r.ticker = f.ticker AND date >= news_date AND date < news_date + 7
GROUP BY ALL
