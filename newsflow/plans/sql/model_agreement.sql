WITH pairs AS (
    SELECT field, a.model AS model_a, b.model AS model_b, count(*) AS articles,
           avg(CAST(a.polarity = b.polarity AS INT)) AS agreement,
           count(*) FILTER (WHERE abs(a.polarity - b.polarity) = 2) AS opposed,
           avg(CAST(a.polarity = -1 AS INT)) * avg(CAST(b.polarity = -1 AS INT))
         + avg(CAST(a.polarity = 0 AS INT)) * avg(CAST(b.polarity = 0 AS INT))
         + avg(CAST(a.polarity = 1 AS INT)) * avg(CAST(b.polarity = 1 AS INT)) AS chance
    FROM polarities a JOIN polarities b USING (news_id, field) WHERE a.model < b.model
    GROUP BY field, a.model, b.model
)
SELECT * EXCLUDE (chance), (agreement - chance) / nullif(1 - chance, 0) AS kappa FROM pairs
