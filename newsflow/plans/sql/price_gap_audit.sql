WITH calendar AS (
    SELECT date, row_number() OVER (ORDER BY date) AS number FROM sessions WHERE ticker = 'SPY'
),
spans AS (
    SELECT ticker, count(*) AS n, min(date) AS first_session, max(date) AS last_session,
           count(*) - count(number) AS extra
    FROM sessions LEFT JOIN calendar USING (date) GROUP BY ticker
),
absences AS (
    SELECT ticker, number - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run
    FROM (SELECT ticker, date, number FROM spans JOIN calendar ON date BETWEEN first_session AND last_session)
    ANTI JOIN sessions USING (ticker, date)
),
gaps AS (
    SELECT ticker, sum(days) AS missing, max(days) AS longest
    FROM (SELECT ticker, count(*) AS days FROM absences GROUP BY ticker, run) GROUP BY ticker
)
SELECT ticker, CAST(coalesce(n, 0) AS INT) AS sessions, first_session, last_session,
       CAST(coalesce(missing, 0) AS INT) AS missing, CAST(coalesce(longest, 0) AS INT) AS longest_gap,
       CAST(coalesce(extra, 0) AS INT) AS extra
FROM (SELECT ticker FROM news UNION SELECT ticker FROM prices)
LEFT JOIN spans USING (ticker) LEFT JOIN gaps USING (ticker)
WHERE ticker != 'SPY'
