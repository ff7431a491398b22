SELECT table_name, date_trunc('month', day)::DATE AS month_start, count(*) AS row_count,
       count(DISTINCT ticker) AS ticker_count, min(day) AS first_date, max(day) AS last_date,
       sum(value)::DOUBLE AS value_sum
FROM (
    SELECT 'prices' AS table_name, ticker, trade_date AS day, close AS value FROM prices
    UNION ALL SELECT 'dividends', ticker, ex_date, cash_dividend FROM dividends
    UNION ALL SELECT 'metrics', ticker, trade_date, adjusted_close::DECIMAL(16, 6) FROM materialize_metrics
)
GROUP BY ALL
