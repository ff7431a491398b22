SELECT ticker, month, coalesce(landed.responses, 0) AS responses, coalesce(landed.valid_rows, 0) AS valid_rows,
       CASE WHEN answered IS NULL THEN 'missing' WHEN NOT answered THEN 'failed'
            WHEN landed.valid_rows = 0 THEN 'empty' ELSE 'filled' END AS status
FROM (SELECT ticker, unnest((SELECT list(month) FROM load_months)) AS month FROM funds)
LEFT JOIN requested_months landed USING (ticker, month)
