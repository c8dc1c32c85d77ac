WITH cells AS (
    SELECT field, CAST(date_trunc('week', news_date) AS DATE) AS week_start,
           unnest(v) AS value, unnest(range(len(v))) AS dimension
    FROM vectors JOIN dated USING (news_id) WHERE time IS NOT NULL
),
weeks AS (
    SELECT field, week_start, dimension, count(*) AS n, avg(value) AS centre, var_pop(value) AS variance
    FROM cells GROUP BY field, week_start, dimension
)
SELECT field, week_start, max(n) AS articles, sum(variance) AS spread,
       sqrt(sum(pow(centre - previous, 2))) AS drift, sqrt(sum(pow(centre - overall, 2))) AS from_overall
FROM weeks
JOIN (SELECT field, dimension, avg(value) AS overall FROM cells GROUP BY ALL) USING (field, dimension)
LEFT JOIN (SELECT field, dimension, week_start + 7 AS week_start, centre AS previous FROM weeks)
    USING (field, dimension, week_start)
GROUP BY field, week_start
