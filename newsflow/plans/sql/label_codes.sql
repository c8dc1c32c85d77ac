WITH firsts AS (
    SELECT model, field, label, news_id, time, count(*) OVER (PARTITION BY model, field, label) AS articles
    FROM predictions JOIN news USING (news_id)
    QUALIFY row_number() OVER (PARTITION BY model, field, label ORDER BY time NULLS LAST, news_id) = 1
)
SELECT model, field, label,
       CAST(row_number() OVER (PARTITION BY model, field ORDER BY time NULLS LAST, news_id) - 1 AS INT) AS label_code,
       news_id AS first_news_id, time AS first_time, articles
FROM firsts
