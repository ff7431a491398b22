SELECT * EXCLUDE (feed, pos, month, element, reason) FROM judged_bars WHERE feed = 'quote' AND reason IS NULL
