SELECT model, field, label, count(*) FILTER (WHERE sign = 0) AS rises, count(*) FILTER (WHERE sign = 1) AS falls,
       count(*) - count(sign) AS unlabelled, avg(market_change) AS mean_change, median(market_change) AS median_change
FROM predictions JOIN labelled USING (news_id) GROUP BY model, field, label
