SELECT filter_id, ticker, count(*) AS selected_days, count(dividend_yield_12m) AS yield_days,
       avg(dividend_yield_12m) AS average_yield
FROM dashboard_filter
GROUP BY ALL
