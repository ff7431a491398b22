SELECT DISTINCT batch_id, upper(ticker) AS ticker, trade_date, volume, amount,
       COLUMNS(['open', 'high', 'low', 'close'])::VARCHAR::DECIMAL(12, 3), trades::INT AS trades, loaded_at
FROM price_batches ANTI JOIN conform_price_batches USING (batch_id, pos)
