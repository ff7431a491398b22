SELECT ticker, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS trading_days,
       TRY_CAST(sum(volume) AS BIGINT) AS volume, TRY_CAST(sum(amount) AS BIGINT) AS amount,
       arg_min(open, trade_date) AS open, max(high) AS high, min(low) AS low, arg_max(close, trade_date) AS close,
       sum(trades)::BIGINT AS trades,
       sum(amount) FILTER (volume > 0 AND amount > 0) / sum(volume) FILTER (volume > 0 AND amount > 0) AS average_price
FROM prices
WHERE prices.close IS NOT NULL
GROUP BY 1, 2
