SELECT feed, batch_seq, pos, ticker, reason, coalesce(element ->> '$', 'null') AS element_text
FROM (FROM judged_bars UNION ALL BY NAME FROM judged_payments)
WHERE reason IS NOT NULL
