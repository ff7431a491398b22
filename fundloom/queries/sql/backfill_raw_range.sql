SELECT * FROM warehouse_dividends WHERE ex_date NOT BETWEEN DATE '2024-11-15' AND DATE '2025-06-10'
UNION ALL
SELECT * FROM dividends WHERE ex_date BETWEEN DATE '2024-11-15' AND DATE '2025-06-10'
