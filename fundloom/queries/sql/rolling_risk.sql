SELECT ticker, trade_date, (count(*) OVER frame)::INT AS frame_rows, avg(daily_return) OVER frame AS mean_return,
       CASE WHEN min(daily_return) OVER frame = max(daily_return) OVER frame THEN 0
            ELSE stddev_pop(daily_return) OVER frame END AS sd_return,
       CASE WHEN frame_rows = 252 THEN sd_return * sqrt(252) END AS vol_252,
       252 * mean_return / nullif(vol_252, 0) AS sharpe_252d
FROM daily_returns
WINDOW frame AS (PARTITION BY ticker ORDER BY trade_date ROWS 251 PRECEDING)
