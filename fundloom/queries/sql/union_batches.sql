SELECT * EXCLUDE (pos, month, element, reason) FROM judged_bars WHERE reason IS NULL
