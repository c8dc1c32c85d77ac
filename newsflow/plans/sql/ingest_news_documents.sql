SELECT delivery_id, news_id, ticker, time, title, body,
       CASE WHEN NOT readable THEN 'malformed'
            WHEN time IS NULL OR title IS NULL OR body IS NULL THEN 'incomplete'
            ELSE 'ok' END AS status
FROM deliveries WHERE kind != 'removed'
