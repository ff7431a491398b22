-- let store_prices = FROM ingest_price_history
-- let store_dividends = FROM ingest_dividends
SELECT * FROM publish_analytics
