SELECT * FROM warehouse_dividends UNION ALL SELECT * FROM dividends
