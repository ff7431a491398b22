-- Every pair of eligible funds, the slow and obvious way.
WITH dates AS (SELECT DISTINCT trade_date FROM daily_returns ORDER BY trade_date DESC LIMIT 252),
series AS (
    SELECT ticker, trade_date, coalesce(move, 0) AS filled
    FROM (SELECT ticker, unnest((SELECT list(trade_date) FROM dates)) AS trade_date FROM distinct_tickers)
    LEFT JOIN usable_returns USING (ticker, trade_date)
    WINDOW fund AS (PARTITION BY ticker)
    QUALIFY count(move) OVER fund >= 200 AND min(filled) OVER fund < max(filled) OVER fund
)
SELECT own.ticker, other.ticker AS peer, round(corr(own.filled, other.filled), 8) AS correlation
FROM series own JOIN series other ON other.trade_date = own.trade_date AND other.ticker <> own.ticker
GROUP BY ALL
