WITH baselines AS (
    SELECT d.ticker, d.news_date, d.articles,
           avg(coalesce(b.articles, 0)) AS baseline_mean, stddev_samp(coalesce(b.articles, 0)) AS baseline_stddev
    FROM (SELECT *, news_date - CAST(unnest(range(1, 31)) AS INT) AS earlier FROM news_days) d
    LEFT JOIN news_days b ON b.ticker = d.ticker AND b.news_date = d.earlier
    GROUP BY ALL
)
SELECT baselines.*, (articles - baseline_mean) / nullif(baseline_stddev, 0) AS z_score, market_change
FROM baselines LEFT JOIN changes USING (ticker, news_date)
