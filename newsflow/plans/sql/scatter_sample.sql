WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sign ORDER BY time, news_id) - 1 AS number
    FROM labelled WHERE sign IS NOT NULL
),
picks AS (
    SELECT sign, unnest(range(m)) * n // m AS number, n / m AS weight
    FROM (SELECT sign, count(*) AS n, least(count(*), 1000) AS m FROM numbered GROUP BY sign)
)
SELECT news_id, ticker, time, market_change, sign, weight FROM numbered JOIN picks USING (sign, number)
