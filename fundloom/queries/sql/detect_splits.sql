SELECT ticker, trade_date, ratio, is_split FROM split_adjusted_prices
