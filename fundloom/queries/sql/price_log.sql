-- Each bar's stored row and then its records, marking the entries that differ from the one before.
SELECT *, [volume, amount, open, high, low, close, trades] AS bar,
       bar IS DISTINCT FROM lag(bar) OVER (PARTITION BY ticker, trade_date ORDER BY batch_id NULLS FIRST) AS differs
FROM (FROM prices UNION ALL BY NAME FROM accepted_price_records)
