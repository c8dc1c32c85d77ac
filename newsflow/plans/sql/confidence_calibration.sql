WITH calls AS (
    SELECT model, field, score, CAST(least(greatest(floor(10 * score), 0), 9) AS INT) AS bin,
           CAST((polarity = 1) = (sign = 0) AS INT) AS hit
    FROM polarities JOIN labelled USING (news_id) WHERE sign IS NOT NULL AND polarity != 0
),
bins AS (
    SELECT model, field, bin, count(*) AS calls, avg(score) AS mean_score, avg(hit) AS hit_rate
    FROM calls GROUP BY model, field, bin
)
SELECT b.*, avg(CAST(c.bin >= b.bin AS INT)) AS coverage, avg(hit) FILTER (WHERE c.bin >= b.bin) AS hit_rate_above
FROM bins b JOIN calls c USING (model, field) GROUP BY ALL
