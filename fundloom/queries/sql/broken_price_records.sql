SELECT DISTINCT batch_id, pos, reason, ticker, trade_date
FROM (
    SELECT *, unnest([
        CASE WHEN ticker IS NULL OR trade_date IS NULL THEN 'null_key' END,
        CASE WHEN length(ticker) > 16 THEN 'ticker_too_long' END,
        CASE WHEN greatest(abs(open), abs(high), abs(low), abs(close)) >= 999999999.9995 THEN 'bad_price' END,
        CASE WHEN trades NOT BETWEEN -2147483648 AND 2147483647 THEN 'trades_out_of_range' END
    ]) AS reason
    FROM price_batches
)
WHERE reason IS NOT NULL
