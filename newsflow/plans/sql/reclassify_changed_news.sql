SELECT news_id, field, label, score, text IS DISTINCT FROM exported AS rescored
FROM (
    SELECT news_id, unnest(['title', 'body']) AS field, unnest([u.title, u.body]) AS text,
           unnest([n.title, n.body]) AS exported
    FROM updated_news u LEFT JOIN news n USING (news_id)
)
JOIN verdicts ON digest = md5(text) AND model = 'local/fin-base'
