WITH means AS (
    SELECT ticker, trade_date,
           CASE WHEN count(*) OVER short = 20 THEN avg(adjusted_close) OVER short END AS sma_20,
           CASE WHEN count(*) OVER long = 60 THEN avg(adjusted_close) OVER long END AS sma_60,
           sma_20 + 2 * stddev_pop(adjusted_close) OVER short AS upper_band,
           sma_20 - 2 * stddev_pop(adjusted_close) OVER short AS lower_band,
           CASE WHEN abs(sma_20 - sma_60) < 1e-8 THEN 0
                WHEN sma_20 > sma_60 THEN 1 WHEN sma_20 < sma_60 THEN -1 END AS trend
    FROM split_adjusted_prices
    WINDOW short AS (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING),
           long AS (PARTITION BY ticker ORDER BY trade_date ROWS 59 PRECEDING)
)
SELECT *, CASE WHEN trend = 1 AND lag(trend) OVER days IN (0, -1) THEN 'up'
               WHEN trend = -1 AND lag(trend) OVER days IN (0, 1) THEN 'down' END AS crossing
FROM means
WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
