SELECT category, trade_date, count(*) AS fund_count, avg(move) AS mean_return,
       100 * product(1 + mean_return) OVER (PARTITION BY category ORDER BY trade_date) AS index_level
FROM usable_returns JOIN filed_funds USING (ticker)
GROUP BY category, trade_date
