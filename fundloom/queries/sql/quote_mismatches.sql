SELECT *, CASE WHEN history_close IS NULL THEN 'unconfirmed' ELSE 'different' END AS status,
       quote_close::DOUBLE / nullif(history_close, 0)::DOUBLE - 1 AS difference
FROM (SELECT ticker, trade_date, last(close ORDER BY batch_seq) AS quote_close FROM latest_quote_scan GROUP BY ALL)
LEFT JOIN (
    SELECT ticker, trade_date, last(close ORDER BY batch_seq, pos) AS history_close FROM clean_prices GROUP BY ALL
) USING (ticker, trade_date)
WHERE quote_close IS DISTINCT FROM history_close
