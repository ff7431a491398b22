WITH sent AS (FROM dividends WHERE updated_at >= ALL (SELECT updated_at FROM warehouse_dividends))
SELECT * FROM warehouse_dividends ANTI JOIN sent USING (ticker, ex_date)
UNION ALL
SELECT * FROM sent
