SELECT ticker, trade_date, volume, amount, open, high, low, close,
       first_value(adjusted_close) OVER entries AS adjusted_close, trades,
       first_value(coalesce(created_at, loaded_at)) OVER entries AS created_at,
       coalesce(updated_at, loaded_at) AS updated_at
FROM price_log
WHERE differs
WINDOW entries AS (PARTITION BY ticker, trade_date ORDER BY batch_id NULLS FIRST)
QUALIFY lead(batch_id) OVER entries IS NULL
