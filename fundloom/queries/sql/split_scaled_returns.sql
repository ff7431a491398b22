WITH days AS (
    SELECT p.ticker, trade_date, adjusted_close, tri_total_return AS default_return,
           coalesce(sum(d.cash) FILTER (ex_date = trade_date), 0) AS cash_today,
           sum(d.cash) / nullif(adjusted_close, 0) AS dividend_yield_12m,
           lag(adjusted_close) OVER (PARTITION BY p.ticker ORDER BY trade_date) AS previous
    FROM daily_returns p
    LEFT JOIN scaled_dividends d ON d.ticker = p.ticker AND ex_date <= trade_date AND ex_date >= trade_date - 365
    GROUP BY p.ticker, trade_date, adjusted_close, tri_total_return
)
SELECT ticker, trade_date,
       CASE WHEN previous IS NULL THEN 0
            WHEN previous <> 0 THEN (adjusted_close + cash_today) / previous - 1 END AS daily_return_tri,
       product(1 + daily_return_tri) FILTER (daily_return_tri > -1)
           OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS tri_total_return,
       dividend_yield_12m, tri_total_return - default_return AS tri_gap
FROM days
