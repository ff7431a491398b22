SELECT * FROM prices QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
