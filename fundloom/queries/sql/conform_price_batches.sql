SELECT * FROM broken_price_records
UNION
SELECT batch_id, pos, 'repeated_key', ticker, trade_date
FROM price_batches ANTI JOIN broken_price_records USING (batch_id, pos)
QUALIFY pos < max(pos) OVER (PARTITION BY batch_id, upper(ticker), trade_date)
