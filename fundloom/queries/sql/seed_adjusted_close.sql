SELECT ticker, trade_date, close, coalesce(adjusted_close, close) AS adjusted_close FROM prices
