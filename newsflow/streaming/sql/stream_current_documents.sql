SELECT news_id, delivery_id, ticker, changed_at, kind = 'removed' AS removed, time, title, body, versions
FROM deciding_deliveries
