WITH month_ends AS (
    SELECT category, date_trunc('month', trade_date)::DATE AS month_start, ticker, sharpe_252d, dividend_yield_12m
    FROM fund_metrics JOIN filed_funds USING (ticker)
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker, month_start)
), scores AS (
    SELECT *, 'sharpe' AS measure, round(sharpe_252d, 8) AS score FROM month_ends
    UNION ALL SELECT *, 'yield', round(dividend_yield_12m, 8) FROM month_ends
)
SELECT category, month_start, measure, (row_number() OVER (contest ORDER BY score DESC, ticker))::INT AS place,
       ticker, score, count(*) OVER contest AS competitors
FROM scores
WHERE score IS NOT NULL
WINDOW contest AS (PARTITION BY category, month_start, measure)
QUALIFY place <= 5
