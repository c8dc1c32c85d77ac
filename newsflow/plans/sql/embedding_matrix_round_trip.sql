SELECT news_id, field, CAST(len(v) AS INT) AS width, sqrt(list_inner_product(v, v)) AS norm,
       list_inner_product(v, CAST(range(1, len(v) + 1) AS DOUBLE[])) AS checksum
FROM vectors
