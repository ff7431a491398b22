WITH targets AS (
    SELECT d.ticker, ex_date, cash_dividend, adjusted_close AS target
    FROM dividends d ASOF JOIN split_adjusted_prices p ON p.ticker = d.ticker AND p.trade_date < d.ex_date
    WHERE cash_dividend > 0
), later_days AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, ex_date ORDER BY trade_date) AS day_no
    FROM targets JOIN split_adjusted_prices USING (ticker)
    WHERE trade_date >= ex_date
)
SELECT ticker, ex_date, cash_dividend, target, min(trade_date) FILTER (adjusted_close >= target) AS recovery_date,
       (min(day_no) FILTER (adjusted_close >= target))::INT AS trading_days
FROM later_days
GROUP BY ALL
