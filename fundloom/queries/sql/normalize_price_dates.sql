SELECT batch_seq, pos, cell[1].price_date AS trade_date, trade_date IS NULL AS trade_date_rejected
FROM read_elements
WHERE feed = 'price' AND len(cells) >= width
