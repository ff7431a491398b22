-- The prices before and after the pending batches, told apart by a first letter on the ticker.
SELECT 'b' || ticker AS ticker, trade_date, close FROM prices
UNION ALL
SELECT 'a' || ticker, trade_date, close FROM keyed_upsert
