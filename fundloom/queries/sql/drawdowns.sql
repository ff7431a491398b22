SELECT *, min(drawdown) OVER (PARTITION BY ticker) AS mdd
FROM (
    SELECT ticker, trade_date, max(adjusted_close) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak,
           adjusted_close / nullif(peak, 0) - 1 AS drawdown
    FROM split_adjusted_prices
)
