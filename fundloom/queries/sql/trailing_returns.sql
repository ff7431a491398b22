WITH ends AS (
    SELECT *, unnest([1, 3, 6, 12, 36]) AS horizon_months
    FROM (FROM daily_returns QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker))
)
SELECT ends.ticker, horizon_months, base.trade_date AS base_date, ends.trade_date AS last_date,
       (1 + ends.total_return) / (1 + base.total_return) - 1 AS price_return,
       (1 + ends.tri_total_return) / (1 + base.tri_total_return) - 1 AS tri_return
FROM ends
ASOF JOIN daily_returns base
    ON base.ticker = ends.ticker AND base.trade_date <= (ends.trade_date - to_months(horizon_months))::DATE
