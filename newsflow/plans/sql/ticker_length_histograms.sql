WITH sizes AS (
    SELECT ticker, field, CAST(length(text) AS DOUBLE) AS size
    FROM (SELECT ticker, unnest(['title', 'body']) AS field, unnest([title, body]) AS text FROM news)
    WHERE text IS NOT NULL
),
spans AS (
    SELECT ticker, field, min(size) - if(min(size) = max(size), 0.5, 0) AS low,
           max(size) + if(min(size) = max(size), 0.5, 0) AS high, CAST(unnest(range(30)) AS INT) AS bin
    FROM sizes GROUP BY ticker, field
),
edges AS (
    SELECT ticker, field, bin, low + bin * ((high - low) / 30) AS lower_edge,
           if(bin = 29, high, low + (bin + 1) * ((high - low) / 30)) AS upper_edge
    FROM spans
)
SELECT edges.*, count(*) AS articles FROM edges JOIN sizes USING (ticker, field)
WHERE size >= lower_edge AND (size < upper_edge OR bin = 29) GROUP BY ALL
