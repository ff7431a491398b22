SELECT p.* REPLACE (
    CASE WHEN p.close IS NULL THEN p.adjusted_close ELSE fresh END AS adjusted_close,
    CASE WHEN p.close IS NULL OR fresh IS NOT DISTINCT FROM p.adjusted_close THEN updated_at
         ELSE TIMESTAMP '2026-02-13 21:00:00' END AS updated_at
)
FROM prices p
LEFT JOIN (
    SELECT ticker, trade_date, TRY_CAST(adjusted_close AS DECIMAL(16, 6)) AS fresh FROM split_adjusted_prices
) USING (ticker, trade_date)
