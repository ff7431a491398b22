SELECT ticker, trade_date, lag(trade_date) OVER days AS previous_date, lag(close) OVER days AS previous_close,
       close, ratio,
       CASE WHEN is_split THEN 'split' WHEN is_div THEN 'ex_date'
            WHEN ratio < 0.1::DOUBLE OR ratio > 5 THEN 'out_of_band' ELSE 'below_threshold' END AS verdict
FROM split_adjusted_prices
WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY abs(ratio - 1) >= 0.2::DOUBLE
