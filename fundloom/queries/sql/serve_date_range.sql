SELECT ticker, trade_date AS row_date, p.ticker IS NOT NULL AS has_price, d.ticker IS NOT NULL AS has_dividend,
       close, volume, cash_dividend, m.* EXCLUDE (ticker, trade_date, daily_return_tri, total_return)
FROM prices p
FULL JOIN (SELECT *, ex_date AS trade_date FROM dividends) d USING (ticker, trade_date)
LEFT JOIN materialize_metrics m USING (ticker, trade_date)
WHERE trade_date BETWEEN DATE '2024-12-16' AND DATE '2025-01-15'
