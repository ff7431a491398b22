WITH earned AS (
    SELECT ticker, year(trade_date)::INT AS calendar_year, count(*) AS trading_days,
           coalesce(product(1 + daily_return) FILTER (daily_return > -1), 1) - 1 AS price_return,
           coalesce(product(1 + daily_return_tri) FILTER (daily_return_tri > -1), 1) - 1 AS tri_return
    FROM daily_returns
    GROUP BY ALL
), paid AS (
    SELECT ticker, year(ex_date) AS calendar_year, count(*) AS payments, sum(cash_dividend) AS cash
    FROM dividends
    WHERE cash_dividend > 0
    GROUP BY ALL
)
SELECT earned.*, coalesce(paid.payments, 0) AS payments, coalesce(paid.cash, 0)::DECIMAL(22, 4) AS cash_paid,
       cash_paid::DOUBLE / earlier.cash::DOUBLE - 1 AS cash_growth
FROM earned
LEFT JOIN paid USING (ticker, calendar_year)
LEFT JOIN paid earlier ON earlier.ticker = earned.ticker AND earlier.calendar_year = earned.calendar_year - 1
