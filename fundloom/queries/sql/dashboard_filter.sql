WITH entries AS (
    SELECT DISTINCT filter_id, start_date, end_date, unnest(
        CASE WHEN len(tickers) > 0 THEN [upper(entry) FOR entry IN tickers]
             ELSE (SELECT list(DISTINCT ticker) FROM prices) END
    ) AS ticker
    FROM dashboard_filters
)
SELECT filter_id, fund_metrics.* EXCLUDE (daily_return_tri, total_return)
FROM entries JOIN fund_metrics USING (ticker)
WHERE trade_date BETWEEN coalesce(start_date, trade_date) AND coalesce(end_date, trade_date)
