WITH held AS (
    SELECT category, horizon_rows, ticker,
           (1 + lead(tri_total_return, horizon_rows) OVER (PARTITION BY ticker, horizon_rows ORDER BY trade_date))
           / (1 + tri_total_return) - 1 AS outcome
    FROM (SELECT *, unnest([21, 63, 252]) AS horizon_rows FROM daily_returns JOIN filed_funds USING (ticker))
)
SELECT category, horizon_rows, count(*) AS holdings, count(DISTINCT ticker) AS fund_count,
       avg((outcome > 1e-9)::INT) AS gain_share, avg(outcome) AS mean_return, median(outcome) AS median_return,
       min(outcome) AS worst_return, max(outcome) AS best_return
FROM held
WHERE outcome IS NOT NULL
GROUP BY ALL
