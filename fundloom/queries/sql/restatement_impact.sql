-- let store_prices = FROM both_sides_prices
-- let store_dividends = SELECT unnest(['b', 'a']) || ticker AS ticker, ex_date, cash_dividend FROM dividends
WITH changes AS (
    SELECT ticker, count(*) - count(o.created_at) AS rows_added, count(o.created_at) AS closes_changed,
           min(trade_date) AS first_changed
    FROM keyed_upsert n LEFT JOIN prices o USING (ticker, trade_date)
    WHERE o.created_at IS NULL OR o.close IS DISTINCT FROM n.close
    GROUP BY ticker
), sides AS (
    SELECT substr(ticker, 2) AS fund, starts_with(ticker, 'a') AS is_after, * EXCLUDE (ticker) FROM fund_metrics
), restated AS (
    SELECT fund, count(*) AS days
    FROM sides o JOIN sides n USING (fund, trade_date)
    WHERE n.is_after AND abs(n.adjusted_close - o.adjusted_close) > 0.0000025
    GROUP BY fund
), figures AS (
    SELECT fund, arg_max(tri_total_return, trade_date) FILTER (NOT is_after) AS tri_before,
           arg_max(tri_total_return, trade_date) FILTER (is_after) AS tri_after,
           min(mdd) FILTER (NOT is_after) AS mdd_before, min(mdd) FILTER (is_after) AS mdd_after
    FROM sides
    GROUP BY fund
)
SELECT changes.*, coalesce(days, 0) AS restated_rows, tri_before, tri_after, mdd_before, mdd_after
FROM changes LEFT JOIN restated ON restated.fund = ticker LEFT JOIN figures ON figures.fund = ticker
