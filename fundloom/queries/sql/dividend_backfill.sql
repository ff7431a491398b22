-- let store_dividends = FROM dividends_before_and_after
-- let store_prices = SELECT * REPLACE (unnest(['before ', 'after ']) || ticker AS ticker) FROM prices
WITH latest AS (
    FROM materialize_metrics QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
), counts AS (
    SELECT ticker, count(*) AS dividend_rows, sum(r.cash_dividend)::DECIMAL(22, 4) AS cash_total,
           count(*) FILTER (d.ticker IS NULL) AS rows_inserted,
           count(*) FILTER (d.ticker IS NOT NULL AND (r.short_name, r.record_date, r.payable_date, r.cash_dividend)
               IS DISTINCT FROM (d.short_name, d.record_date, d.payable_date, d.cash_dividend)) AS rows_changed
    FROM reloaded_dividends r LEFT JOIN dividends d USING (ticker, ex_date)
    GROUP BY ticker
)
SELECT counts.*, b.tri_total_return AS tri_before, a.tri_total_return AS tri_after,
       b.dividend_yield_12m AS yield_before, a.dividend_yield_12m AS yield_after
FROM counts
LEFT JOIN latest b ON b.ticker = 'before ' || counts.ticker
LEFT JOIN latest a ON a.ticker = 'after ' || counts.ticker
