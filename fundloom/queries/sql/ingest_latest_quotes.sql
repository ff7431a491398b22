-- let delivered_bars = SELECT *, 0 AS pos FROM latest_quote_scan
SELECT * FROM ingest_price_history
