SELECT ticker, dataset_name, min(time) AS first_time, max(time) AS last_time, count(*) AS articles,
       count(*) FILTER (WHERE incomplete) AS null_rejects,
       count(*) FILTER (WHERE NOT incomplete AND length(body) > 1000) AS long_rejects,
       count(*) FILTER (WHERE NOT incomplete AND length(body) <= 1000) AS kept
FROM (SELECT *, time IS NULL OR title IS NULL OR body IS NULL AS incomplete FROM news)
JOIN dataset_names USING (ticker)
GROUP BY ticker, dataset_name
