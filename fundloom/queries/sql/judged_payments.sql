SELECT feed, batch_seq, pos, ticker, element, cells[2] AS short_name, cells[6] AS cash_cell,
       cell[3].dividend_date AS ex_date,
       coalesce(cell[4].dividend_date, ex_date) AS record_date,
       coalesce(cell[5].dividend_date, ex_date) AS payable_date,
       CASE WHEN cell[6].bare IS NOT NULL THEN cell[6] ELSE
           [later FOR later IN cell[7:] IF length(later.bare) <= 12 AND regexp_full_match(later.bare, '-?\d+\.\d+')][1]
       END AS found,
       round(found['number'], 6) AS cash,
       CASE WHEN cells IS NULL THEN 'not_list'
            WHEN len(cells) < 6 THEN 'wrong_width'
            WHEN ex_date IS NULL THEN 'bad_date'
            WHEN found['bare'] IS NULL THEN 'bad_number'
            WHEN cash IS NULL OR abs(cash) >= 100000000 OR length(short_name) > 64 OR length(ticker) > 16
                THEN 'too_large'
       END AS reason
FROM read_elements
WHERE feed = 'dividend'
