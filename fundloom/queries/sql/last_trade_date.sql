SELECT ticker, trade_date AS last_date FROM metrics_latest
