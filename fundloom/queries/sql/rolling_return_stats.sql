SELECT ticker, trade_date, frame_rows, mean_return, sd_return FROM rolling_risk
