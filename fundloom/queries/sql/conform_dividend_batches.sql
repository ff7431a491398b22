WITH broken AS (
    SELECT batch_id, pos, unnest([
        CASE WHEN ticker IS NULL OR ex_date IS NULL THEN 'null_key' END,
        CASE WHEN length(ticker) > 16 THEN 'ticker_too_long' END,
        CASE WHEN length(short_name) > 64 THEN 'short_name_too_long' END
    ]) AS reason, ticker, ex_date
    FROM dividend_batches
)
SELECT * FROM broken WHERE reason IS NOT NULL
UNION
SELECT batch_id, pos, 'repeated_key', ticker, ex_date
FROM dividend_batches ANTI JOIN (FROM broken WHERE reason IS NOT NULL) USING (batch_id, pos)
QUALIFY pos < max(pos) OVER (PARTITION BY batch_id, upper(ticker), ex_date)
