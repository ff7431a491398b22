SELECT * EXCLUDE (feed, element, reason) FROM judged_bars WHERE feed = 'price' AND reason IS NULL
