WITH records AS (
    SELECT *, flatten(list(carried) OVER (PARTITION BY batch_id)) AS sets FROM dividend_batches
), entries AS (
    SELECT *, ['short_name', 'record_date', 'payable_date', 'cash_dividend'] AS sets, [] AS place FROM dividends
    UNION ALL BY NAME
    SELECT * REPLACE (upper(ticker) AS ticker), [batch_id, pos] AS place
    FROM records
    WHERE length(ticker) <= 16 AND ex_date IS NOT NULL
)
SELECT ticker, last(short_name ORDER BY place) FILTER (list_contains(sets, 'short_name')) AS short_name, ex_date,
       last(record_date ORDER BY place) FILTER (list_contains(sets, 'record_date')) AS record_date,
       last(payable_date ORDER BY place) FILTER (list_contains(sets, 'payable_date')) AS payable_date,
       last(cash_dividend ORDER BY place) FILTER (list_contains(sets, 'cash_dividend')) AS cash_dividend
FROM entries
GROUP BY ticker, ex_date
