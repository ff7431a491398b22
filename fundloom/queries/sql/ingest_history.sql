-- let months_in_load = FROM requested_months WHERE month BETWEEN DATE '2020-01-01' AND DATE '2025-09-01'
SELECT 'prices' AS table_name, ticker, trade_date AS row_date, n.close::DECIMAL(13, 4) AS row_value,
       CASE WHEN o.created_at IS NULL THEN 'inserted'
            WHEN o.updated_at <> n.updated_at THEN 'changed' ELSE 'kept' END AS outcome
FROM ingest_price_history n LEFT JOIN prices o USING (ticker, trade_date)
UNION ALL
SELECT 'dividends', ticker, ex_date, n.cash_dividend,
       CASE WHEN o.created_at IS NULL THEN 'inserted' WHEN o.updated_at <> n.updated_at THEN 'changed' ELSE 'kept' END
FROM ingest_dividends n LEFT JOIN dividends o USING (ticker, ex_date)
