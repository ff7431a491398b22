-- let delivered_bars = SELECT *, batch_id AS batch_seq, 0 AS pos FROM accepted_price_records
SELECT ticker, trade_date, created_at, updated_at FROM ingest_price_history
