WITH bars AS (
    SELECT *, dense_rank() OVER (ORDER BY trade_date) AS market_day,
           close IS NULL OR close <= 0 OR high < low OR open > high OR open < low OR close > high OR close < low
           OR volume < 0 OR amount < 0 OR trades < 0 AS is_bad
    FROM prices
), stepped AS (
    SELECT *, market_day - lag(market_day, 1, market_day - 1) OVER (PARTITION BY ticker ORDER BY trade_date) AS step
    FROM bars
)
SELECT ticker, funds.ticker IS NOT NULL AS tracked, count(trade_date) AS price_rows,
       min(trade_date) AS first_date, max(trade_date) AS last_date,
       ((SELECT max(market_day) FROM bars) - max(market_day))::INT AS days_behind,
       (max(market_day) - min(market_day) + 1 - price_rows)::INT AS missing_days,
       (max(step) - 1)::INT AS longest_gap, count(*) FILTER (is_bad) AS bad_bars
FROM funds FULL JOIN stepped USING (ticker)
GROUP BY 1, 2
