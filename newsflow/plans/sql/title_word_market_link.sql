WITH words AS (
    SELECT token, count(*) FILTER (WHERE sign = 1) AS falls, count(*) FILTER (WHERE sign = 0) AS rises,
           count(DISTINCT ticker) AS tickers, avg(market_change) AS mean_change
    FROM (
        SELECT DISTINCT news_id, ticker, sign, market_change,
               lower(unnest(regexp_extract_all(title, '[A-Za-z0-9]+'))) AS token
        FROM labelled WHERE sign IS NOT NULL
    )
    GROUP BY token HAVING count(*) >= 5
)
SELECT *, ln((falls + 0.5) / ((SELECT count(*) FROM labelled WHERE sign = 1) - falls + 0.5))
        - ln((rises + 0.5) / ((SELECT count(*) FROM labelled WHERE sign = 0) - rises + 0.5)) AS log_odds
FROM words
