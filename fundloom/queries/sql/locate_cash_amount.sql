SELECT batch_seq, pos, ticker, cash_cell, cash
FROM judged_payments
WHERE reason IS NULL OR reason NOT IN ('not_list', 'wrong_width')
