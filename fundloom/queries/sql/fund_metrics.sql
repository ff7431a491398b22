SELECT ticker, trade_date, adjusted_close, daily_return, daily_return_tri, tri_total_return, total_return,
       vol_252, sharpe_252d, drawdown, mdd, dividend_12m::DOUBLE AS dividend_12m, dividend_yield_12m
FROM daily_returns
JOIN rolling_risk USING (ticker, trade_date)
JOIN drawdowns USING (ticker, trade_date)
JOIN trailing_dividend_yield USING (ticker, trade_date)
