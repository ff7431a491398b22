WITH days AS (
    SELECT p.ticker, trade_date, adjusted_close, coalesce(cash_dividend, 0)::DECIMAL(12, 4) AS cash,
           lag(adjusted_close) OVER (PARTITION BY p.ticker ORDER BY trade_date) AS previous
    FROM split_adjusted_prices p LEFT JOIN store_dividends d ON d.ticker = p.ticker AND d.ex_date = p.trade_date
), moves AS (
    SELECT * EXCLUDE (previous),
           CASE WHEN previous IS NULL THEN 0 WHEN previous <> 0 THEN adjusted_close / previous - 1 END AS daily_return,
           CASE WHEN previous IS NULL THEN 0
                WHEN previous <> 0 THEN (adjusted_close + cash) / previous - 1 END AS daily_return_tri
    FROM days
)
SELECT *, product(1 + daily_return) FILTER (daily_return > -1) OVER so_far - 1 AS total_return,
       product(1 + daily_return_tri) FILTER (daily_return_tri > -1) OVER so_far - 1 AS tri_total_return
FROM moves
WINDOW so_far AS (PARTITION BY ticker ORDER BY trade_date)
