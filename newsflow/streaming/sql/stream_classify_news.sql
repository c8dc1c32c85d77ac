WITH routed AS (
    SELECT news_id, ticker, CASE WHEN time IS NULL OR title IS NULL OR body IS NULL THEN 'missing'
                                 WHEN length(body) > 1000 THEN 'long' ELSE 'kept' END AS route
    FROM news
)
SELECT * FROM routed LEFT JOIN (SELECT *, 'kept' AS route FROM classified) USING (news_id, route)
