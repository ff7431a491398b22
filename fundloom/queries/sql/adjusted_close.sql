SELECT ticker, trade_date, adjusted_close FROM split_adjusted_prices
