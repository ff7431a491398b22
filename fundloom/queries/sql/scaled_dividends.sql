SELECT d.ticker, ex_date, payable_date, cash_dividend::DOUBLE * coalesce(factor, 1) AS cash
FROM dividends d ASOF LEFT JOIN split_adjusted_prices p ON p.ticker = d.ticker AND p.trade_date <= d.ex_date
