SELECT batch_seq, pos, ticker, len(cells)::INT AS cell_count, cells[1] AS listed_ticker, cells[2] AS short_name,
       cells[3] AS ex_date, cells[4] AS record_date, cells[5] AS payable_date, cells[6] AS cash
FROM feed_elements
WHERE feed = 'dividend' AND len(cells) >= width
