SELECT * FROM materialize_metrics QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
