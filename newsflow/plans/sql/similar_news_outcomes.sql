WITH stories AS (
    SELECT news_id, labelled.ticker, news_date, market_change, sign, v FROM labelled JOIN vectors USING (news_id)
    WHERE field = 'body'
),
nearest AS (
    SELECT a.news_id, b.news_id AS earlier_id, b.market_change AS outcome, b.sign AS fell,
           row_number() OVER (PARTITION BY a.news_id ORDER BY list_distance(a.v, b.v), b.news_id) AS rank
    FROM stories a
    JOIN stories b ON b.ticker = a.ticker AND b.news_date <= a.news_date - 7 AND b.market_change IS NOT NULL
    QUALIFY rank <= 5
)
SELECT news_id, CAST(count(rank) AS INT) AS precedents, arg_min(earlier_id, rank) AS nearest_id,
       avg(fell) AS fall_share, avg(outcome) AS mean_change
FROM stories LEFT JOIN nearest USING (news_id) GROUP BY news_id
