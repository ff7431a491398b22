SELECT ticker, trade_date, (row_number() OVER (PARTITION BY ticker ORDER BY trade_date))::INT AS day_no,
       volume, amount, open, high, low, close, trades
FROM prices SEMI JOIN funds USING (ticker)
