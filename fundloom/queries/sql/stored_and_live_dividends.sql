SELECT 'stored ' || ticker AS ticker, ex_date, cash_dividend FROM dividends
UNION ALL
SELECT 'live ' || ticker, ex_date, cash_dividend FROM partial_column_upsert
