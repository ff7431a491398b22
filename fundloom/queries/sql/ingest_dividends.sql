WITH winners AS (
    FROM merge_same_day_dividends QUALIFY batch_seq = max(batch_seq) OVER (PARTITION BY ticker, ex_date)
)
SELECT * FROM dividends ANTI JOIN winners USING (ticker, ex_date)
UNION ALL
SELECT ticker, w.short_name, ex_date, w.record_date, w.payable_date, w.cash_dividend,
       coalesce(d.created_at, TIMESTAMP '2026-02-13 21:00:00'),
       CASE WHEN (w.short_name, w.record_date, w.payable_date, w.cash_dividend)
                 IS NOT DISTINCT FROM (d.short_name, d.record_date, d.payable_date, d.cash_dividend)
            THEN d.updated_at ELSE TIMESTAMP '2026-02-13 21:00:00' END
FROM winners w LEFT JOIN dividends d USING (ticker, ex_date)
