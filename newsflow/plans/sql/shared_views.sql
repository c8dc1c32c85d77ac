-- Views that several statements build on. The session's time zone must be UTC.
WITH sessions AS (
    SELECT DISTINCT ticker, date, close FROM prices WHERE isfinite(close)
),
shared_sessions AS (
    SELECT s.*, b.close AS benchmark_close FROM sessions s JOIN sessions b ON b.date = s.date AND b.ticker = 'SPY'
),
dated AS (
    SELECT news_id, ticker, time, title, body, CAST(time AS DATE) AS news_date FROM news
),
news_days AS (
    SELECT ticker, news_date, count(*) AS articles FROM dated WHERE news_date IS NOT NULL GROUP BY ALL
),
-- Every day that has a session in its look-back, with those sessions.
lookbacks AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, news_date ORDER BY date) - 1 AS x
    FROM (SELECT ticker, date + CAST(unnest(range(1, 31)) AS INT) AS news_date, date, close FROM sessions)
),
trends AS (
    SELECT ticker, news_date, CAST(count(*) AS INT) AS n_lookback,
           min(date) AS first_session, max(date) AS last_session,
           CASE WHEN count(*) = 1 THEN 0 ELSE regr_slope(close, x) END AS slope,
           CASE WHEN count(*) = 1 THEN min(close) ELSE regr_intercept(close, x) END AS intercept
    FROM lookbacks GROUP BY ticker, news_date
),
forwards AS (
    SELECT ticker, news_date, date, close, benchmark_close, close - slope * benchmark_close AS residual,
           CAST(row_number() OVER (PARTITION BY ticker, news_date ORDER BY date) AS INT) AS step
    FROM (SELECT *, date - CAST(unnest(range(7)) AS INT) AS news_date FROM shared_sessions)
    LEFT JOIN trends USING (ticker, news_date)
),
changes AS (
    SELECT ticker, news_date, CAST(count(*) AS INT) AS n_forward, 4 * sum(residual) AS market_change,
           CAST(sum(residual) < 0 AS INT) AS sign
    FROM forwards GROUP BY ticker, news_date
),
complete_articles AS (
    SELECT dated.*, market_change, sign,
           CAST(length(body) AS INT) AS body_length, CAST(length(title) AS INT) AS title_length
    FROM dated LEFT JOIN changes USING (ticker, news_date)
    WHERE time IS NOT NULL AND title IS NOT NULL AND body IS NOT NULL
),
labelled AS (
    SELECT * FROM complete_articles WHERE body_length <= 1000
),
dataset_names AS (
    SELECT ticker,
           concat(ticker, '_', strftime(min(time), '%Y-%m-%d-%H-%M_'), strftime(max(time), '%Y-%m-%d-%H-%M_'))
               AS dataset_name
    FROM news GROUP BY ticker
),
session_returns AS (
    SELECT ticker, date, row_number() OVER w AS number,
           close / lag(close) OVER w - 1 AS own, benchmark_close / lag(benchmark_close) OVER w - 1 AS market
    FROM shared_sessions WHERE close > 0 AND benchmark_close > 0
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
-- Reads a cell as JSON after changing its quotes, which is right for labels without quotes of their own.
prediction_cells AS (
    SELECT DISTINCT news_id, model, unnest(['title', 'body']) AS field,
           TRY_CAST(replace(unnest([prediction_title, prediction_body]), '''', '"') AS JSON) AS cell
    FROM saved_predictions
),
predictions AS (
    SELECT news_id, model, field,
           CASE WHEN readable THEN cell ->> 'label' ELSE 'error' END AS label,
           CASE WHEN readable THEN number ELSE 1.0 END AS score
    FROM (
        SELECT *, TRY_CAST(cell ->> 'score' AS DOUBLE) AS number,
               json_type(cell, 'label') = 'VARCHAR' AND json_type(cell, 'score') != 'VARCHAR' AND isfinite(number)
                   AS readable
        FROM prediction_cells
    )
),
polarities AS (
    SELECT * FROM predictions JOIN model_labels USING (model, label)
),
body_tones AS (
    SELECT model, ticker, news_date, polarity, polarity * score AS tone
    FROM polarities JOIN dated USING (news_id) WHERE field = 'body' AND time IS NOT NULL
),
deliveries AS (
    SELECT delivery_id, news_id, ticker, kind, changed_at, object IS NOT NULL AS readable,
           CASE WHEN regexp_full_match(
                    object ->> 'time',
                    '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
                THEN TRY_CAST(object ->> 'time' AS TIMESTAMPTZ) END AS time,
           CASE WHEN json_type(object, 'title') = 'VARCHAR' THEN object ->> 'title' END AS title,
           CASE WHEN json_type(object, 'body') = 'VARCHAR' THEN object ->> 'body' END AS body
    FROM (
        SELECT DISTINCT *, TRY_CAST(document AS JSON) AS parsed,
               CASE WHEN kind != 'removed' AND json_type(parsed) = 'OBJECT' THEN parsed END AS object
        FROM news_feed
    )
),
deciding_deliveries AS (
    SELECT *, count(*) OVER (PARTITION BY news_id) AS versions FROM deliveries WHERE readable OR kind = 'removed'
    QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY changed_at DESC, delivery_id DESC) = 1
),
updated_news AS (
    SELECT news_id, ticker, time, title, body, delivery_id,
           CASE WHEN news_id IN (SELECT news_id FROM news) THEN 'replaced' ELSE 'inserted' END AS action
    FROM deciding_deliveries WHERE kind != 'removed'
    UNION ALL
    SELECT news_id, ticker, time, title, body, NULL, 'untouched' FROM news ANTI JOIN deciding_deliveries USING (news_id)
),
updated_prices AS (
    SELECT ticker, date, coalesce(u.close, p.close) AS close,
           CASE WHEN update_id IS NULL THEN p.volume ELSE u.volume END AS volume, update_id,
           CASE WHEN p.close IS NULL THEN 'inserted' WHEN u.close != p.close THEN 'corrected' ELSE 'unchanged' END
               AS action
    FROM (SELECT DISTINCT ticker, date, close, volume FROM prices WHERE isfinite(close)) p
    FULL JOIN (
        SELECT * FROM price_updates WHERE isfinite(close)
        QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, update_id DESC) = 1
    ) u USING (ticker, date)
),
-- Every model's verdict on every text of the news, before and after the feed is applied.
text_tokens AS (
    SELECT md5(text) AS digest,
           unnest(list_append([lower(t) FOR t IN regexp_extract_all(text, '[A-Za-z0-9]+')], '[CLS]')) AS token
    FROM (SELECT unnest([title, body]) AS text FROM news UNION SELECT unnest([title, body]) FROM deliveries)
    WHERE text IS NOT NULL
),
logits AS (
    SELECT digest, model, label, sum(weight) AS logit, max(sum(weight)) OVER (PARTITION BY digest, model) AS top
    FROM text_tokens JOIN (
        SELECT model, label, token, weight FROM classifier_weights
        UNION ALL SELECT DISTINCT model, label, '[CLS]', 0 FROM classifier_weights
    ) USING (token)
    GROUP BY digest, model, label
),
verdicts AS (
    SELECT digest, model, min(label) FILTER (WHERE logit = top) AS label, 1 / sum(exp(logit - top)) AS score
    FROM logits GROUP BY digest, model
),
classified AS (
    SELECT news_id, t.label AS label_title, t.score AS score_title, b.label AS label_body, b.score AS score_body
    FROM news
    LEFT JOIN verdicts t ON t.digest = md5(title) AND t.model = 'local/fin-base'
    LEFT JOIN verdicts b ON b.digest = md5(body) AND b.model = 'local/fin-base'
),
vectors AS (
    SELECT news_id, ticker, field, CAST(embedding AS DOUBLE[]) AS v FROM saved_embeddings
),
ticker_pairs AS (
    SELECT a.ticker, a.field, a.news_id, b.news_id AS neighbour_id, list_distance(a.v, b.v) AS distance
    FROM vectors a JOIN vectors b ON a.ticker = b.ticker AND a.field = b.field AND a.news_id != b.news_id
)
