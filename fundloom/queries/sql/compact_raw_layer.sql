WITH newest AS (
    SELECT DISTINCT *, count(*) OVER same_key AS rows_before
    FROM warehouse_dividends
    WINDOW same_key AS (PARTITION BY ticker, ex_date)
    QUALIFY updated_at = max(updated_at) OVER same_key
)
SELECT * EXCLUDE (rows_before), count(*) OVER (PARTITION BY ticker, ex_date) > 1 AS conflict, rows_before FROM newest
