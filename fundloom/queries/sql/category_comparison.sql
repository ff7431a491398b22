SELECT filter_id, category, count(*) AS fund_count, avg(earned.period_return) AS avg_return, avg(cagr) AS avg_cagr,
       avg(max_drawdown) AS avg_max_drawdown, avg(volatility) AS avg_volatility, avg(sharpe) AS avg_sharpe,
       avg(average_yield) AS avg_yield
FROM period_return earned
JOIN period_risk USING (filter_id, ticker)
JOIN average_dividend_yield USING (filter_id, ticker)
JOIN filed_funds USING (ticker)
GROUP BY ALL
