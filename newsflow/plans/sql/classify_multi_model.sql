SELECT news_id, model, field, label, score
FROM (SELECT news_id, unnest(['title', 'body']) AS field, md5(unnest([title, body])) AS digest FROM labelled)
JOIN verdicts USING (digest)
