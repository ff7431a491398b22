SELECT batch_seq, pos, ticker, len(cells)::INT AS cell_count, cells[1] AS trade_date, cells[2] AS volume,
       cells[3] AS amount, cells[4] AS open, cells[5] AS high, cells[6] AS low, cells[7] AS close,
       cells[8] AS change, cells[9] AS trades
FROM feed_elements
WHERE feed = 'price' AND len(cells) >= width
