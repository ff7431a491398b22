SELECT ticker, trade_date, vol_252 FROM rolling_risk
