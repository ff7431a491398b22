WITH days AS (
    SELECT *, lag(trade_date) OVER so_far AS day_before, lead(trade_date) OVER so_far AS day_after,
           count(*) FILTER (drawdown IS NULL OR drawdown >= 0) OVER so_far AS episode
    FROM drawdowns
    WINDOW so_far AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT ticker, min(day_before) AS peak_date, first(trade_date ORDER BY drawdown, trade_date) AS trough_date,
       last(day_after ORDER BY trade_date) AS recovery_date, min(drawdown) AS depth, count(*) AS days_under
FROM days
WHERE drawdown < 0
GROUP BY ticker, episode
