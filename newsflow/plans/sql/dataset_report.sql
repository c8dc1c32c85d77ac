WITH measured AS (
    SELECT * FROM (
        SELECT unnest(['title_length', 'body_length', 'market_change']) AS measure,
               unnest([title_length, body_length, market_change]) AS value
        FROM labelled
    ) WHERE value IS NOT NULL
),
spans AS (
    SELECT measure, min(value) - if(min(value) = max(value), 0.5, 0) AS low,
           max(value) + if(min(value) = max(value), 0.5, 0) AS high, CAST(unnest(range(30)) AS INT) AS bin
    FROM measured GROUP BY measure
),
edges AS (
    SELECT measure, bin, low + bin * ((high - low) / 30) AS lower_edge,
           if(bin = 29, high, low + (bin + 1) * ((high - low) / 30)) AS upper_edge
    FROM spans
)
SELECT edges.*, count(*) FILTER (WHERE value >= lower_edge AND (value < upper_edge OR bin = 29)) AS articles
FROM edges JOIN measured USING (measure) GROUP BY ALL
UNION ALL SELECT 'sign', 0, NULL, NULL, count(*) FROM labelled WHERE sign = 0
UNION ALL SELECT 'sign', 1, NULL, NULL, count(*) FROM labelled WHERE sign = 1
