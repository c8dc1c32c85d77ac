WITH profiles AS (
    SELECT ticker, list(mean ORDER BY dimension) AS v
    FROM (
        SELECT ticker, dimension, avg(value) AS mean
        FROM (SELECT ticker, unnest(v) AS value, unnest(range(len(v))) AS dimension FROM vectors WHERE field = 'body')
        GROUP BY ticker, dimension
    )
    GROUP BY ticker HAVING sum(mean * mean) > 0
),
pairs AS (
    SELECT a.ticker, b.ticker AS peer, list_cosine_similarity(a.v, b.v) AS similarity
    FROM profiles a JOIN profiles b ON a.ticker != b.ticker
)
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY round(similarity, 9) DESC, peer) AS INT) AS rank,
       peer, similarity
FROM pairs QUALIFY rank <= 5
