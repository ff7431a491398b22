SELECT ticker, trade_date, is_div FROM split_adjusted_prices
