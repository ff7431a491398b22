WITH earned AS (
    SELECT filter_id, ticker, min(trade_date) AS first_date, max(trade_date) AS last_date,
           arg_max(1 + tri_total_return, trade_date) / arg_min(1 + tri_total_return, trade_date) - 1 AS period_return,
           coalesce(pow(1 + period_return, 365 / nullif(last_date - first_date, 0)) - 1, 0) AS cagr
    FROM dashboard_filter
    GROUP BY filter_id, ticker
)
SELECT * REPLACE (CASE WHEN isfinite(cagr) THEN cagr END AS cagr) FROM earned
