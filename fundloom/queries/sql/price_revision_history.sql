WITH numbered AS (
    SELECT *, sum(differs::INT) OVER (PARTITION BY ticker, trade_date ORDER BY batch_id NULLS FIRST)::INT AS version
    FROM price_log
)
SELECT ticker, trade_date, version, volume, amount, open, high, low, close, trades,
       min(batch_id) FILTER (differs) AS from_batch,
       lead(from_batch) OVER (PARTITION BY ticker, trade_date ORDER BY version) AS to_batch,
       count(batch_id) AS deliveries
FROM numbered
GROUP BY ticker, trade_date, version, volume, amount, open, high, low, close, trades
