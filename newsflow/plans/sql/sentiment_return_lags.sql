WITH tones AS (
    SELECT model, t.ticker, number AS anchor, avg(tone) AS tone
    FROM body_tones t JOIN session_returns r ON r.ticker = t.ticker AND date = news_date GROUP BY ALL
)
SELECT model, CAST(number - anchor AS INT) AS session_lag, count(*) AS pairs,
       CASE WHEN count(DISTINCT tone) > 1 AND count(DISTINCT own - market) > 1 THEN corr(tone, own - market) END
           AS correlation
FROM tones JOIN session_returns USING (ticker) WHERE abs(number - anchor) <= 5 AND own IS NOT NULL
GROUP BY model, session_lag
