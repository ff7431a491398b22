SELECT ticker, trade_date, sharpe_252d FROM rolling_risk
