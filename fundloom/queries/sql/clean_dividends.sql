SELECT batch_seq, pos, ticker, short_name, ex_date, record_date, payable_date, cash::DECIMAL(18, 6) AS cash
FROM judged_payments
WHERE reason IS NULL
