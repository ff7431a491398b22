SELECT ticker, trade_date, cash FROM daily_returns
