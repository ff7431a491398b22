SELECT batch_seq, pos,
       TRY_CAST(cell[4].bare AS DECIMAL(38, 6)) AS open, TRY_CAST(cell[5].bare AS DECIMAL(38, 6)) AS high,
       TRY_CAST(cell[6].bare AS DECIMAL(38, 6)) AS low, TRY_CAST(cell[7].bare AS DECIMAL(38, 6)) AS close,
       cell[4].bare IS NULL AS open_rejected, cell[5].bare IS NULL AS high_rejected,
       cell[6].bare IS NULL AS low_rejected, cell[7].bare IS NULL AS close_rejected
FROM read_elements
WHERE feed = 'price' AND len(cells) >= width
