-- The prices before and after the batch log as two sets of funds, so that one pass gives the metrics of each.
SELECT 'stored ' || ticker AS ticker, trade_date, close FROM prices
UNION ALL
SELECT 'live ' || ticker, trade_date, close FROM keyed_upsert
