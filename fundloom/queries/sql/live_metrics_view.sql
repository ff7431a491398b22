-- let store_prices = FROM stored_and_live_prices
-- let store_dividends = FROM stored_and_live_dividends
SELECT live.* REPLACE (live.ticker[6:] AS ticker), stored.tri_total_return AS stored_tri_total_return
FROM materialize_metrics live
LEFT JOIN materialize_metrics stored
    ON stored.ticker = 'stored ' || live.ticker[6:] AND stored.trade_date = live.trade_date
WHERE live.ticker LIKE 'live %'
