SELECT batch_seq, ticker, ex_date, first(short_name ORDER BY pos) AS short_name,
       first(record_date ORDER BY pos) AS record_date, first(payable_date ORDER BY pos) AS payable_date,
       TRY_CAST(round(sum(cash), 4) AS DECIMAL(12, 4)) AS cash_dividend
FROM clean_dividends
GROUP BY batch_seq, ticker, ex_date
HAVING cash_dividend IS NOT NULL
