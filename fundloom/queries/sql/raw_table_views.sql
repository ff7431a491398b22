SELECT d.ticker, ex_date, d.* EXCLUDE (ticker, ex_date), close
FROM dividends d LEFT JOIN prices p ON p.ticker = d.ticker AND p.trade_date = d.ex_date
