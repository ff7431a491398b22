SELECT ticker, trade_date, daily_return_tri AS move
FROM daily_returns
QUALIFY trade_date > min(trade_date) OVER (PARTITION BY ticker) AND abs(round(daily_return_tri, 8)) < 0.25
