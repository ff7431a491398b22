SELECT filter_id, ticker, date_trunc('month', trade_date)::DATE AS month_start, max(trade_date) AS last_date,
       max(tri_total_return) AS peak_return, arg_max(tri_total_return, trade_date) AS month_end_return
FROM dashboard_filter
GROUP BY ALL
