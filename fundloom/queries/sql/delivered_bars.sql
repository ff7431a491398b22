SELECT *
FROM clean_prices
SEMI JOIN funds USING (ticker)
SEMI JOIN months_in_load USING (ticker, month)
LEFT JOIN stop_months USING (ticker)
WHERE stop_month IS NULL OR month <= stop_month
