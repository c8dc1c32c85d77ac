SELECT field, news_id AS news_id_a, neighbour_id AS news_id_b, ticker, distance
FROM ticker_pairs WHERE news_id < neighbour_id AND distance <= 0.4
