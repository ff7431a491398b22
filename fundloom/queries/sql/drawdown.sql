SELECT ticker, trade_date, drawdown FROM drawdowns
