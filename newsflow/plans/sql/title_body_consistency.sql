SELECT news_id,
       list_inner_product(t.v, b.v) / nullif(sqrt(list_inner_product(t.v, t.v) * list_inner_product(b.v, b.v)), 0)
           AS similarity,
       pt.polarity AS title_polarity, pb.polarity AS body_polarity, abs(pt.polarity - pb.polarity) = 2 AS conflict
FROM (FROM vectors WHERE field = 'title') t
JOIN (FROM vectors WHERE field = 'body') b USING (news_id)
LEFT JOIN (FROM polarities WHERE field = 'title' AND model = 'ext/fin-large') pt USING (news_id)
LEFT JOIN (FROM polarities WHERE field = 'body' AND model = 'ext/fin-large') pb USING (news_id)
