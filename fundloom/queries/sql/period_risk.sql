WITH days AS (
    SELECT filter_id, ticker, adjusted_close / nullif(max(adjusted_close) OVER so_far, 0) - 1 AS fall,
           CASE WHEN trade_date > min(trade_date) OVER so_far THEN daily_return END AS move
    FROM dashboard_filter
    WINDOW so_far AS (PARTITION BY filter_id, ticker ORDER BY trade_date)
)
SELECT filter_id, ticker, count(move) AS return_days, min(fall) AS max_drawdown,
       CASE WHEN count(DISTINCT move) = 1 THEN 0 ELSE stddev_pop(move) * sqrt(252) END AS volatility,
       252 * avg(move) / nullif(volatility, 0) AS sharpe
FROM days
GROUP BY filter_id, ticker
