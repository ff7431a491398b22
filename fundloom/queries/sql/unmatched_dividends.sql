WITH traded AS (FROM prices WHERE close IS NOT NULL)
SELECT d.ticker, ex_date, cash_dividend, earlier.trade_date AS previous_date, later.trade_date AS next_date,
       CASE WHEN previous_date IS NULL AND next_date IS NULL THEN 'no_prices'
            WHEN previous_date IS NULL THEN 'before_history'
            WHEN next_date IS NULL THEN 'after_history' ELSE 'gap' END AS reason,
       cash_dividend::DOUBLE / nullif(earlier.close, 0)::DOUBLE AS lost_return
FROM dividends d
ASOF LEFT JOIN traded earlier ON earlier.ticker = d.ticker AND earlier.trade_date < d.ex_date
ASOF LEFT JOIN traded later ON later.ticker = d.ticker AND later.trade_date > d.ex_date
WHERE NOT EXISTS (FROM traded t WHERE t.ticker = d.ticker AND t.trade_date = d.ex_date)
