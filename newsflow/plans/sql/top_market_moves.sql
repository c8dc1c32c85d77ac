WITH days AS (
    SELECT *, count(*) OVER (PARTITION BY ticker, news_date) AS articles FROM labelled WHERE sign IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, news_date ORDER BY time, news_id) = 1
)
SELECT ticker, sign,
       CAST(row_number() OVER (PARTITION BY ticker, sign ORDER BY round(abs(market_change), 4) DESC, news_date) AS INT)
           AS rank,
       news_date, market_change, articles, news_id, title
FROM days QUALIFY rank <= 3
