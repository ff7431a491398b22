SELECT 'prices' AS table_name, count(*) AS row_count, count(DISTINCT ticker) AS ticker_count FROM prices
UNION ALL SELECT 'dividends', count(*), count(DISTINCT ticker) FROM dividends
UNION ALL SELECT 'metrics', 0, 0
