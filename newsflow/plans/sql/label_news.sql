SELECT news_id, ticker, time, market_change, sign, body_length, title_length FROM labelled
