SELECT news_id, field,
       CAST(row_number() OVER (PARTITION BY news_id, field ORDER BY distance, neighbour_id) AS INT) AS rank,
       ticker, neighbour_id, distance
FROM ticker_pairs QUALIFY rank <= 14
