SELECT ticker, ex_date, count(*) AS payments, sum(cash_dividend)::DECIMAL(22, 4) AS cash_dividend
FROM dividends
GROUP BY ALL
