WITH calendar AS (
    SELECT date, lag(date) OVER w AS previous, lead(date) OVER w AS next, lead(close) OVER w / close - 1 AS benchmark
    FROM sessions WHERE ticker = 'SPY' AND close > 0
    WINDOW w AS (ORDER BY date)
    QUALIFY previous IS NOT NULL AND next IS NOT NULL
), signals AS (
    SELECT model, ticker, date, next, sum(polarity) AS signal
    FROM body_tones JOIN calendar ON news_date >= previous AND news_date < date GROUP BY ALL
), positions AS (
    SELECT model, s.date, signal, coalesce(sign(signal) * (sold.close / bought.close - 1), 0) AS earned
    FROM signals s
    JOIN sessions bought ON bought.ticker = s.ticker AND bought.date = s.date AND bought.close > 0
    LEFT JOIN sessions sold ON sold.ticker = s.ticker AND sold.date = s.next AND sold.close > 0
    WHERE signal != 0
), days AS (
    SELECT model, date, count(*) FILTER (WHERE signal > 0) AS longs, count(*) FILTER (WHERE signal < 0) AS shorts,
           coalesce(avg(earned), 0) AS strategy_return, benchmark AS benchmark_return
    FROM (SELECT DISTINCT model, date, benchmark FROM body_tones, calendar) LEFT JOIN positions USING (model, date)
    GROUP BY model, date, benchmark
)
SELECT *, 1 - equity / greatest(1, max(equity) OVER (PARTITION BY model ORDER BY date)) AS drawdown
FROM (SELECT *, product(1 + strategy_return) OVER (PARTITION BY model ORDER BY date) AS equity FROM days)
