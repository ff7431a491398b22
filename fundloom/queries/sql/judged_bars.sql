SELECT feed, batch_seq, pos, ticker, month, element,
       CASE feed WHEN 'price' THEN cell[1].price_date ELSE cell[1].quote_date END AS trade_date,
       TRY_CAST(trunc(cell[2].number) AS BIGINT) AS volume,
       TRY_CAST(trunc(cell[3].number) AS BIGINT) AS amount,
       TRY_CAST(round(cell[4].number, 3) AS DECIMAL(12, 3)) AS open,
       TRY_CAST(round(cell[5].number, 3) AS DECIMAL(12, 3)) AS high,
       TRY_CAST(round(cell[6].number, 3) AS DECIMAL(12, 3)) AS low,
       TRY_CAST(round(cell[7].number, 3) AS DECIMAL(12, 3)) AS close,
       TRY_CAST(trunc(cell[9].number) AS INT) AS trades,
       CASE WHEN cells IS NULL THEN 'not_list'
            WHEN len(cells) < 9 OR (feed = 'quote' AND len(cells) > 9) THEN 'wrong_width'
            WHEN trade_date IS NULL THEN 'bad_date'
            WHEN cell[7].bare IS NULL THEN 'bad_number'
            WHEN feed = 'quote' AND NOT regexp_full_match(
                concat_ws(' ', cell[2].bare, cell[3].bare, cell[9].bare), '[+-]?\d+ [+-]?\d+ [+-]?\d+'
            ) THEN 'bad_number'
            WHEN length(ticker) > 16 OR list_count([volume, amount, open, high, low, close, trades])
                < list_count([cell[place].bare FOR place IN [2, 3, 4, 5, 6, 7, 9]]) THEN 'too_large'
       END AS reason
FROM read_elements
WHERE feed = 'price' OR (feed = 'quote' AND pos = last_pos)
