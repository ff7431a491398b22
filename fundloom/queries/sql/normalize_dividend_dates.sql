SELECT batch_seq, pos, cell[3].dividend_date AS ex_date, cell[4].dividend_date AS record_date,
       cell[5].dividend_date AS payable_date, ex_date IS NULL AS ex_date_rejected,
       record_date IS NULL AS record_date_rejected, payable_date IS NULL AS payable_date_rejected
FROM read_elements
WHERE feed = 'dividend' AND len(cells) >= width
