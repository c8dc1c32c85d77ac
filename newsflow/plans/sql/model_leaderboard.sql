WITH signed AS (
    SELECT model, field, polarity, sign, polarity * score AS tone
    FROM polarities JOIN labelled USING (news_id) WHERE sign IS NOT NULL
),
beaten AS (
    SELECT *, sum(sign) OVER (PARTITION BY model, field ORDER BY tone)
            - sum(sign) OVER (PARTITION BY model, field, tone) / 2 AS falls_below
    FROM signed
)
SELECT model, field, count(*) AS articles, count(*) FILTER (WHERE polarity != 0) AS calls,
       avg(CAST((polarity = 1) = (sign = 0) AS INT)) FILTER (WHERE polarity != 0) AS accuracy,
       nullif(corr(polarity, -sign) FILTER (WHERE polarity != 0), CAST('nan' AS DOUBLE)) AS mcc,
       sum(falls_below * (1 - sign)) / nullif(sum(sign) * sum(1 - sign), 0) AS auc
FROM beaten GROUP BY model, field
