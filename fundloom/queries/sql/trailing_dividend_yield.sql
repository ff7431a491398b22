SELECT p.ticker, trade_date, sum(cash_dividend)::DECIMAL(22, 4) AS dividend_12m,
       dividend_12m / nullif(adjusted_close, 0) AS dividend_yield_12m
FROM split_adjusted_prices p
LEFT JOIN store_dividends d ON d.ticker = p.ticker AND ex_date <= trade_date AND ex_date >= trade_date - 365
GROUP BY p.ticker, trade_date, adjusted_close
