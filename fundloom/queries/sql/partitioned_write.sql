SELECT date_trunc('year', trade_date)::DATE AS period, count(*) AS row_count,
       count(DISTINCT ticker) AS ticker_count, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM prices
GROUP BY ALL
