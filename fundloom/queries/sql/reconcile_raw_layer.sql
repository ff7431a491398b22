SELECT ticker, ex_date, count(w.ticker) AS raw_rows,
       count(*) FILTER (
           (w.ticker, w.short_name, w.record_date, w.payable_date, w.cash_dividend)
           IS NOT DISTINCT FROM (d.ticker, d.short_name, d.record_date, d.payable_date, d.cash_dividend)
       ) AS matching_rows,
       CASE WHEN count(d.ticker) = 0 THEN 'extra' WHEN raw_rows = 0 THEN 'missing'
            WHEN matching_rows < raw_rows THEN 'different' WHEN raw_rows > 1 THEN 'repeated' ELSE 'equal' END AS status,
       (coalesce(sum(w.cash_dividend), 0) - coalesce(max(d.cash_dividend), 0))::DECIMAL(24, 4) AS cash_excess
FROM dividends d FULL JOIN warehouse_dividends w USING (ticker, ex_date)
GROUP BY 1, 2
