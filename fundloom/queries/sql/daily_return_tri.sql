SELECT ticker, trade_date, daily_return_tri FROM daily_returns
