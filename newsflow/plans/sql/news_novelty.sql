WITH stories AS (
    SELECT news_id, news.ticker, time, v FROM news JOIN vectors USING (news_id)
    WHERE field = 'body' AND time IS NOT NULL
),
pairs AS (
    SELECT a.news_id, a.ticker, b.news_id AS earlier_id, list_distance(a.v, b.v) AS distance
    FROM stories a
    LEFT JOIN stories b ON b.ticker = a.ticker AND b.time < a.time AND b.time >= a.time - INTERVAL 720 HOURS
)
SELECT news_id, ticker, count(earlier_id) AS predecessors,
       first(earlier_id ORDER BY distance, earlier_id) AS nearest_id, min(distance) AS novelty
FROM pairs GROUP BY news_id, ticker
