SELECT ticker, trade_date, tri_total_return FROM daily_returns
