WITH means AS (
    SELECT ticker, trade_date, row_number() OVER days AS day_no,
           CASE WHEN daily_return_tri > -1 THEN 1 + daily_return_tri ELSE 1 END AS growth,
           MAP {
               5: avg(adjusted_close) OVER (days ROWS 4 PRECEDING),
               10: avg(adjusted_close) OVER (days ROWS 9 PRECEDING),
               20: avg(adjusted_close) OVER (days ROWS 19 PRECEDING),
               60: avg(adjusted_close) OVER (days ROWS 59 PRECEDING),
               120: avg(adjusted_close) OVER (days ROWS 119 PRECEDING),
               240: avg(adjusted_close) OVER (days ROWS 239 PRECEDING)
           } AS mean
    FROM daily_returns WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
), positions AS (
    SELECT * EXCLUDE (mean),
           coalesce(lag(mean[fast_rows] - mean[slow_rows], 2) OVER days >= 1e-8, false) AS invested,
           coalesce(lag(mean[fast_rows] - mean[slow_rows], 1) OVER days >= 1e-8, false) != invested AS switched
    FROM means, unnest([5, 10, 20]) f(fast_rows), unnest([60, 120, 240]) s(slow_rows)
    WHERE day_no >= slow_rows
    WINDOW days AS (PARTITION BY ticker, fast_rows, slow_rows ORDER BY trade_date)
), valued AS (
    SELECT *, product(if(invested, growth, 1) * if(switched, 0.999::DOUBLE, 1)) OVER days AS worth
    FROM positions WINDOW days AS (PARTITION BY ticker, fast_rows, slow_rows ORDER BY trade_date)
)
SELECT ticker, fast_rows, slow_rows, min(trade_date) AS start_date,
       count(*) FILTER (invested) AS days_invested, count(*) FILTER (switched) AS switches,
       arg_max(worth, trade_date) - 1 AS strategy_return, min(worth / peak) - 1 AS max_drawdown,
       product(growth) FILTER (day_no > slow_rows) - 1 AS hold_return
FROM (SELECT *, max(worth) OVER (PARTITION BY ticker, fast_rows, slow_rows ORDER BY trade_date) AS peak FROM valued)
GROUP BY ticker, fast_rows, slow_rows
HAVING count(*) > 1
