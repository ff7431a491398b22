WITH RECURSIVE reached(ticker, member) AS (
    SELECT ticker, ticker FROM funds
    UNION
    SELECT reached.ticker, peer FROM reached JOIN fund_correlations c ON c.ticker = member AND correlation >= 0.98
), candidates AS (
    SELECT category, ticker, name, trade_date AS size_date,
           (units::DECIMAL(20, 0) * close)::DECIMAL(33, 3) AS fund_size,
           (SELECT min(member) FROM reached WHERE reached.ticker = funds.ticker) AS family
    FROM funds JOIN prices USING (ticker) JOIN fund_units USING (ticker)
    WHERE category IS NOT NULL AND close > 0 AND units > 0 AND report_date = trade_date
      AND trade_date BETWEEN DATE '2025-10-08' - 30 AND DATE '2025-10-08'
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
), largest AS (
    SELECT * EXCLUDE (family), count(*) OVER (PARTITION BY category, family) - 1 AS lookalikes_dropped
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY category, family ORDER BY fund_size DESC, ticker) = 1
)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY fund_size DESC, ticker))::INT AS place,
       * EXCLUDE (category)
FROM largest
QUALIFY place <= 5
