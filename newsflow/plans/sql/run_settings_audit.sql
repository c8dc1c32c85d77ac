SELECT run_id, ticker, period, max_length, length_col, nb_comp, nb_clust, model_name,
       nullif(concat_ws('; ',
           CASE WHEN ticker IS NULL THEN 'ticker is missing' END,
           CASE WHEN coalesce(period, 0) < 1 THEN 'period is not positive' END,
           CASE WHEN coalesce(max_length, 0) < 1 THEN 'max_length is not positive' END,
           CASE WHEN coalesce(length_col, '') NOT IN ('body_Length', 'title_Length') THEN 'length_col is unknown' END,
           CASE WHEN coalesce(nb_comp, 0) NOT BETWEEN 1 AND 384 THEN 'nb_comp is out of range' END,
           CASE WHEN coalesce(nb_clust, 0) < 1 THEN 'nb_clust is not positive' END,
           CASE WHEN NOT EXISTS (FROM classifier_weights WHERE model = model_name) THEN 'model_name is unknown' END
       ), '') AS problems
FROM run_settings
