SELECT news_id, model, prediction_title, prediction_body,
       t.label AS label_title, t.score AS score_title, b.label AS label_body, b.score AS score_body
FROM (SELECT DISTINCT * FROM saved_predictions)
JOIN (FROM predictions WHERE field = 'title') t USING (news_id, model)
JOIN (FROM predictions WHERE field = 'body') b USING (news_id, model)
