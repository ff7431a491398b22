SELECT ticker, min(month) AS stop_month
FROM (
    FROM months_in_load
    WHERE answered
    WINDOW months AS (PARTITION BY ticker ORDER BY month)
    QUALIFY valid_rows = 0 AND lag(valid_rows) OVER months = 0 AND max(valid_rows) OVER months > 0
)
GROUP BY ticker
