WITH cards AS (
    SELECT filter_id, ticker, min(trade_date) AS first_date, max(trade_date) AS last_date,
           max(tri_total_return) AS total_return,
           coalesce(pow(1 + total_return, 365 / nullif(last_date - first_date, 0)) - 1, 0) AS cagr
    FROM dashboard_filter
    GROUP BY filter_id, ticker
)
SELECT * REPLACE (CASE WHEN isfinite(cagr) THEN cagr END AS cagr) FROM cards
