SELECT * FROM updated_news
