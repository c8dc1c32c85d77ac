WITH settings AS (
    SELECT lookback_days, unnest([1, 3, 7, 10]) AS horizon_days FROM (SELECT unnest([10, 30, 60]) AS lookback_days)
),
slopes AS (
    SELECT ticker, news_date, lookback_days, CASE WHEN count(*) = 1 THEN 0 ELSE regr_slope(close, x) END AS slope
    FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, news_date, lookback_days ORDER BY date) AS x
        FROM (SELECT *, unnest([10, 30, 60]) AS lookback_days FROM news_days) JOIN sessions USING (ticker)
        WHERE date >= news_date - lookback_days AND date < news_date
    )
    GROUP BY ticker, news_date, lookback_days
),
figures AS (
    SELECT ticker, news_date, lookback_days, horizon_days,
           (horizon_days + 1) / 2 * sum(close - slope * benchmark_close) AS figure
    FROM slopes JOIN settings USING (lookback_days) JOIN shared_sessions USING (ticker)
    WHERE date >= news_date AND date < news_date + horizon_days
    GROUP BY ticker, news_date, lookback_days, horizon_days
)
SELECT lookback_days, horizon_days, count(figure) AS labelled, count(*) FILTER (WHERE figure < 0) AS falls,
       avg(abs(figure)) AS mean_abs_change, count(*) FILTER (WHERE (figure < 0) != (market_change < 0)) AS flipped
FROM settings LEFT JOIN (
    FROM dated JOIN figures USING (ticker, news_date) LEFT JOIN changes USING (ticker, news_date)
) USING (lookback_days, horizon_days)
GROUP BY lookback_days, horizon_days
