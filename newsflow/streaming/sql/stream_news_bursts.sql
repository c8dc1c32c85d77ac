WITH marked AS (
    SELECT *, lag(time) OVER (PARTITION BY ticker ORDER BY time, news_id) AS previous,
           CAST(epoch_us(time) - epoch_us(previous) > 3600e6 AS INT) AS opens
    FROM news WHERE time IS NOT NULL
)
SELECT ticker, min(time) AS first_time, max(time) AS last_time, count(*) AS articles,
       first(news_id ORDER BY time, news_id) AS first_news_id
FROM (SELECT *, sum(coalesce(opens, 0)) OVER (PARTITION BY ticker ORDER BY time, news_id) AS burst FROM marked)
GROUP BY ticker, burst HAVING count(*) >= 2
