SELECT ticker, trade_date, dividend_12m FROM trailing_dividend_yield
