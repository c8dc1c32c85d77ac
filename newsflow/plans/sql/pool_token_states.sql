WITH means AS (
    SELECT news_id, dimension, CAST(coalesce(list_sum(attention_mask), 0) AS INT) AS n_tokens,
           coalesce(list_sum([CAST(token_vectors[t + 1][dimension] AS DOUBLE) * attention_mask[t + 1]
                              FOR t IN range(len(attention_mask))]), 0) / greatest(n_tokens, 1e-9) AS mean
    FROM (SELECT *, unnest(range(1, 17)) AS dimension FROM token_states)
),
texts AS (
    SELECT news_id, n_tokens, list(mean ORDER BY dimension) AS pooled, sqrt(sum(mean * mean)) AS norm
    FROM means GROUP BY news_id, n_tokens
)
SELECT *, [x / greatest(norm, 1e-12) FOR x IN pooled] AS embedding FROM texts
