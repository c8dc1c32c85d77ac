WITH days AS (
    SELECT model, ticker, news_date, count(*) AS articles, count(*) FILTER (WHERE polarity = 1) AS positive,
           count(*) FILTER (WHERE polarity = -1) AS negative, avg(tone) AS tone
    FROM body_tones GROUP BY model, ticker, news_date
)
SELECT d.*, count(*) AS articles_7d, avg(t.tone) AS tone_7d
FROM days d JOIN body_tones t
  ON t.model = d.model AND t.ticker = d.ticker AND t.news_date BETWEEN d.news_date - 6 AND d.news_date
GROUP BY ALL
