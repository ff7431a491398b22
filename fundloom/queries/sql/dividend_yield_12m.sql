SELECT ticker, trade_date, dividend_yield_12m FROM trailing_dividend_yield
