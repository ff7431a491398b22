SELECT batch_seq, pos, TRY_CAST(trunc(cell[2].number) AS BIGINT) AS volume,
       TRY_CAST(trunc(cell[3].number) AS BIGINT) AS amount, TRY_CAST(trunc(cell[9].number) AS BIGINT) AS trades,
       cell[2].bare IS NULL AS volume_rejected, cell[3].bare IS NULL AS amount_rejected,
       cell[9].bare IS NULL AS trades_rejected
FROM read_elements
WHERE feed = 'price' AND len(cells) >= width
