SELECT ticker, category AS index_category, count(*) AS pair_days,
       CASE WHEN count(DISTINCT mean_return) > 1 THEN regr_slope(move, mean_return) END AS beta,
       252 * (avg(move) - beta * avg(mean_return)) AS alpha,
       CASE WHEN beta IS NOT NULL AND count(DISTINCT move) > 1 THEN corr(move, mean_return) END AS correlation,
       stddev_pop(move - mean_return) * sqrt(252) AS tracking_error
FROM usable_returns JOIN category_index USING (trade_date)
GROUP BY ticker, category
HAVING pair_days >= 60
