WITH texts AS (
    SELECT news_id, field, regexp_extract_all(text, '[A-Za-z0-9]+')[:512] AS words
    FROM (SELECT news_id, unnest(['title', 'body']) AS field, unnest([title, body]) AS text FROM news)
    WHERE text IS NOT NULL
),
occurrences AS (
    SELECT news_id, field, coalesce(token, '[UNK]') AS token, count(*) AS n
    FROM (SELECT news_id, field, lower(unnest(words)) AS word FROM texts) LEFT JOIN encoder_vocab ON token = word
    GROUP BY ALL
),
means AS (
    SELECT news_id, field, dimension, sum(n * CAST(value AS DOUBLE)) / sum(n) AS mean
    FROM occurrences
    JOIN (SELECT token, unnest(vector) AS value, unnest(range(384)) AS dimension FROM encoder_vocab) USING (token)
    GROUP BY news_id, field, dimension
),
pooled AS (
    SELECT news_id, field, list(mean ORDER BY dimension) AS v, greatest(sqrt(sum(mean * mean)), 1e-12) AS norm
    FROM means GROUP BY news_id, field
)
SELECT news_id, field, CAST(len(words) AS INT) AS n_tokens,
       CAST(coalesce([x / norm FOR x IN v], [0 FOR x IN range(384)]) AS FLOAT[]) AS embedding
FROM texts LEFT JOIN pooled USING (news_id, field)
