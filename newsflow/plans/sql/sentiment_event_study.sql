WITH events AS (
    SELECT polarity, ticker,
           (SELECT min(number) FROM session_returns r
            WHERE r.ticker = t.ticker AND date >= news_date AND date < news_date + 7) AS anchor
    FROM body_tones t WHERE model = 'ext/fin-large'
),
means AS (
    SELECT polarity, CAST(number - anchor AS INT) AS session_offset, count(*) AS events,
           avg(own - market) AS mean_excess
    FROM events JOIN session_returns USING (ticker) WHERE abs(number - anchor) <= 5 AND own IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(mean_excess) OVER (PARTITION BY polarity ORDER BY session_offset) AS cumulative_excess FROM means
