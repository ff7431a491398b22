WITH compared AS (
    SELECT ticker, trade_date, close,
           EXISTS (FROM store_dividends d WHERE d.ticker = p.ticker AND d.ex_date = p.trade_date) AS is_div,
           lag(close::DOUBLE) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous
    FROM store_prices p
    WHERE close IS NOT NULL
), tested AS (
    SELECT *, coalesce(close::DOUBLE / nullif(previous, 0), 1) AS ratio,
           NOT is_div AND abs(ratio - 1) >= 0.25 AND ratio BETWEEN 0.1::DOUBLE AND 5 AS is_split
    FROM compared
)
SELECT * EXCLUDE (previous),
       product(CASE WHEN is_split THEN previous / close::DOUBLE ELSE 1 END)
           OVER (PARTITION BY ticker ORDER BY trade_date) AS factor,
       round(close::DOUBLE * factor, 6) AS adjusted_close
FROM tested
