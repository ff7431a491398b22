SELECT ticker, trade_date, total_return FROM daily_returns
