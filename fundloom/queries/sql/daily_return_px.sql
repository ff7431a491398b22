SELECT ticker, trade_date, daily_return FROM daily_returns
