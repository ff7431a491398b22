WITH winners AS (
    FROM delivered_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY batch_seq DESC, pos DESC) = 1
)
SELECT * FROM prices ANTI JOIN winners USING (ticker, trade_date)
UNION ALL
SELECT ticker, trade_date, w.volume, w.amount, w.open, w.high, w.low, w.close, p.adjusted_close, w.trades,
       coalesce(p.created_at, TIMESTAMP '2026-02-13 21:00:00'),
       CASE WHEN p.updated_at IS NOT NULL AND [w.volume, w.amount, w.open, w.high, w.low, w.close, w.trades]
                 IS NOT DISTINCT FROM [p.volume, p.amount, p.open, p.high, p.low, p.close, p.trades]
            THEN p.updated_at ELSE TIMESTAMP '2026-02-13 21:00:00' END
FROM winners w LEFT JOIN prices p USING (ticker, trade_date)
