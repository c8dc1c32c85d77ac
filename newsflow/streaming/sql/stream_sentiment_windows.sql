SELECT ticker, window_start, count(*) AS articles, count(*) FILTER (WHERE polarity = 1) AS positive,
       count(*) FILTER (WHERE polarity = -1) AS negative, avg(score_title) AS mean_score
FROM (
    SELECT *, to_timestamp((floor(epoch(date_trunc('hour', time)) / 21600) - unnest(range(4))) * 21600) AS window_start
    FROM news JOIN classified USING (news_id) WHERE time IS NOT NULL AND title IS NOT NULL
)
LEFT JOIN model_labels ON model = 'local/fin-base' AND label = label_title
GROUP BY ticker, window_start
