WITH placeholders AS (
    SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                   '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'])
)
SELECT news_id, ticker, dataset_name, time,
       CASE WHEN title NOT IN (FROM placeholders) THEN title END AS title,
       CASE WHEN body NOT IN (FROM placeholders) THEN body END AS body
FROM news JOIN dataset_names USING (ticker)
