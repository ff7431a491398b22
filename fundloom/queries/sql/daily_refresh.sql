-- let months_in_load = FROM requested_months WHERE month BETWEEN DATE '2025-10-01' AND DATE '2026-02-13'
-- let store_prices = FROM ingest_price_history
-- let store_dividends = FROM ingest_dividends
SELECT * FROM materialize_metrics
