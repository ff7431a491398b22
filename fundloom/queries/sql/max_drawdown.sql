SELECT ticker, trade_date, mdd FROM drawdowns
