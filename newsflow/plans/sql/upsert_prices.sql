SELECT * FROM updated_prices
